"""Format-preserving permutations of finite domains, using a Feistel network with cycle walking.

See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (CT-RSA 2002). The round function
is keyed SHAKE-256. This is not a certified implementation of a standard such as FF1.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence

_NUM_ROUNDS = 10


class FeistelCipher:
    """A keyed, format-preserving permutation. Set `reverse` to apply its inverse."""

    def __init__(self, key: bytes, reverse: bool = False) -> None:
        if not key:
            raise ValueError("The key must not be empty")
        self._key = hashlib.sha256(key).digest()
        self._step = -1 if reverse else 1

    def permute(
        self,
        values: Sequence,
        domains: Sequence[Sequence],
        tweak: str,
        is_valid: Callable[[list], bool] = lambda values: True,
    ) -> list:
        """Map `values`, one from each of `domains`, to another combination that passes `is_valid`.

        The values are permuted jointly, so inputs that differ in one position give unrelated
        outputs. Each `tweak` selects a different permutation.
        """
        number = 0
        for value, domain in zip(values, domains, strict=True):
            number = number * len(domain) + domain.index(value)
        size = math.prod(map(len, domains))
        while True:
            number = self.successor(number, size, tweak)
            permuted, quotient = [], number
            for domain in reversed(domains):
                quotient, index = divmod(quotient, len(domain))
                permuted.insert(0, domain[index])
            if is_valid(permuted):
                return permuted

    def successor(self, number: int, size: int, tweak: str) -> int:
        """Return the next number in a key-dependent cyclic ordering of `range(size)`.

        Unlike a plain cipher, this has no fixed points unless `size` is 1.
        """
        position = self._walk(number, size, tweak, backwards=False)
        return self._walk((position + self._step) % size, size, tweak, backwards=True)

    def _walk(self, number: int, size: int, tweak: str, backwards: bool) -> int:
        """Cycle-walk the smallest square domain covering `size` until the result is in range."""
        modulus = math.isqrt(size - 1) + 1
        digest_bytes = modulus.bit_length() // 8 + 16

        def round_function(round_idx: int, half: int) -> int:
            message = f"{size}:{round_idx}:{half}:{tweak}".encode()
            return int.from_bytes(
                hashlib.shake_256(self._key + message).digest(digest_bytes)
            )

        while True:
            left, right = divmod(number, modulus)
            for round_idx in range(_NUM_ROUNDS):
                if backwards:
                    left, right = (
                        right - round_function(_NUM_ROUNDS - 1 - round_idx, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_idx, right)) % modulus,
                    )
            number = left * modulus + right
            if number < size:
                return number
