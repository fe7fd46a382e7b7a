"""Match many glob patterns at once with a bit-parallel Shift-And automaton.

Each pattern has one bit for its start state and one per character, all packed into a single vector
of 64-bit words. A bit is set while the input read so far matches its pattern up to that position.
Each input byte shifts and masks the whole vector, so the cost of a step does not depend on how many
patterns are still active (Navarro and Raffinot, "Flexible Pattern Matching in Strings", 2002).

| Syntax | Matches |
|---|---|
| `*`, `**` | any sequence without a slash; any sequence, including slashes |
| `?` | any single character except a slash |
| `[a-z.]`, `[!a-z]` | one of the listed ASCII characters; any other character except a slash |
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_ANY_BYTE = frozenset(range(256))
_NON_SEPARATOR_BYTES = _ANY_BYTE - {ord("/")}
_UTF8_CONTINUATION_BYTES = frozenset(range(0x80, 0xC0))
_TOKEN_PATTERN = re.compile(r"\*+|\[(!?)([^\]]+)\]|.", re.DOTALL)
_STATE_WORDS_PER_BATCH = 1 << 18


def escape(text: str) -> str:
    """Escape glob metacharacters so that the pattern matches `text` literally."""
    return re.sub(r"[*?\[]", r"[\g<0>]", text)


@dataclass
class _State:
    """An NFA state: the bytes that enter it from the previous state, and its self-loop bytes."""

    entered_by: frozenset[int]
    kept_by: frozenset[int] = frozenset()


class GlobAutomaton:
    """Matches entire texts against a list of globs. Uses 64 bytes per pattern character."""

    def __init__(self, patterns: Sequence[str]) -> None:
        # One extra bit at the end is the "no match" sentinel.
        num_words = sum(len(pattern.encode()) + 1 for pattern in patterns) // 64 + 1
        self._enter, self._keep = np.zeros((2, 256, num_words), np.uint64)
        self._initial, self._final = np.zeros((2, num_words), np.uint64)
        self._pattern_ending_at = np.full(64 * num_words + 1, -1, np.int32)
        position = 0
        for pattern_idx, pattern in enumerate(patterns):
            self._initial[position // 64] |= np.uint64(1 << position % 64)
            for state in _parse(pattern):
                word_idx = position // 64
                bit = np.uint64(1 << position % 64)
                self._enter[list(state.entered_by), word_idx] |= bit
                self._keep[list(state.kept_by), word_idx] |= bit
                position += 1
            self._final[word_idx] |= bit
            self._pattern_ending_at[position - 1] = pattern_idx

    def first_matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the index of the first matching pattern for each UTF-8 text, or -1 if none."""
        matches = np.empty(len(texts), np.int64)
        batch_size = max(_STATE_WORDS_PER_BATCH // len(self._final), 1)
        for start in range(0, len(texts), batch_size):
            accepted = self._run(texts[start : start + batch_size]) & self._final
            word_idx = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(word_idx)), word_idx]
            lowest_set_bit = 64 * word_idx + np.bitwise_count(
                ~bits & (bits - np.uint64(1))
            )
            matches[start : start + batch_size] = self._pattern_ending_at[
                np.where(bits, lowest_set_bit, -1)
            ]
        return matches

    def _run(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the final state vector of each text.

        Texts advance in lockstep, sorted longest first so that the active ones form a prefix.
        """
        lengths = np.array([len(text) for text in texts])
        order = np.argsort(-lengths)
        data = np.frombuffer(b"".join(texts), np.uint8)
        starts = (np.cumsum(lengths) - lengths)[order]
        states = np.tile(self._initial, (len(texts), 1))
        for offset, num_active in enumerate(
            len(texts) - np.cumsum(np.bincount(lengths))[:-1]
        ):
            current = states[:num_active]
            input_bytes = data[starts[:num_active] + offset]
            shifted = current << np.uint64(1)
            shifted[:, 1:] |= current[:, :-1] >> np.uint64(63)
            current[:] = (
                shifted & self._enter[input_bytes] | current & self._keep[input_bytes]
            )
        return states[np.argsort(order)]


def _parse(pattern: str) -> list[_State]:
    states = [_State(frozenset())]
    for token in _TOKEN_PATTERN.finditer(pattern):
        negated, char_class = token.groups()
        if token[0].startswith("*"):
            states[-1].kept_by = _NON_SEPARATOR_BYTES if token[0] == "*" else _ANY_BYTE
        elif token[0] == "?" or negated:
            lead_bytes = (
                _NON_SEPARATOR_BYTES
                - _UTF8_CONTINUATION_BYTES
                - _members(char_class or "")
            )
            states.append(_State(lead_bytes, _UTF8_CONTINUATION_BYTES))
        elif char_class:
            states.append(_State(_members(char_class)))
        else:
            states.extend(_State(frozenset([byte])) for byte in token[0].encode())
    return states


def _members(char_class: str) -> frozenset[int]:
    if not char_class.isascii():
        raise ValueError(
            f"A character class may list only ASCII, unlike [{char_class}]"
        )
    ranges = re.findall("(.)(?:-(.))?", char_class, re.DOTALL)
    return frozenset(
        code for low, high in ranges for code in range(ord(low), ord(high or low) + 1)
    )
