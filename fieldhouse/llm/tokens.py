"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import json
import struct
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fieldhouse.llm.texts import (
    EncodedWords,
    apply_text_udf,
    as_bytes,
    kept_between_tasks,
)

TOKEN_ID_BYTES = 4
_CACHED_WORDS = 340_000
_MAX_CACHED_WORD_LENGTH = 32

# With these settings whitespace only separates tokens, so words can be encoded independently.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def with_token_ids(
    documents: DataFrame, tokenizer_path: str, eos_token_id: int, text: str = "text"
) -> DataFrame:
    """Add `ids`: each text's token ids plus `eos_token_id`, as little-endian 32-bit integers.

    No other special tokens are added, so a null or empty text yields only the EOS token. The
    tokenizer file is read on the driver and broadcast; its size is independent of the data.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    definition_broadcast = documents.sparkSession.sparkContext.broadcast(definition)
    eos_bytes = _pack_ids([eos_token_id])

    def encode_batch(texts: pa.Array) -> dict[str, list[bytes]]:
        encode = kept_between_tasks(block_encoder, definition_broadcast.value)
        return {"ids": [ids + eos_bytes for ids in encode(texts)]}

    return apply_text_udf(documents, text, encode_batch, "ids binary")


def block_encoder(definition: str) -> Callable[[pa.Array], list[bytes]]:
    """Build a function that encodes texts as packed token ids, from a tokenizer's JSON."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _is_wordwise(json.loads(definition)):
        return _WordCache(tokenizer).encode_block
    return lambda texts: [_encode(tokenizer, text) for text in as_bytes(texts)]


def _is_wordwise(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and all(
            _has_special_token_format(token["content"])
            for token in config["added_tokens"]
        )
    )


def _has_special_token_format(token: str) -> bool:
    return token[:2] + token[-2:] == "<||>" and token[2:-2].isalnum()


class _WordCache(dict):
    """A cache of packed token ids by word, which avoids most tokenizer calls.

    A wordwise tokenizer is case-insensitive and never merges letters with punctuation, so `Word,`
    reuses the entry for `word`, which can be passed directly to the model. A full cache evicts its
    newest half, since frequent words tend to be seen early.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self._tokenizer = tokenizer
        self._model = tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        stripped = word.rstrip(b".,;:!?#$%&*")
        if stripped != word and stripped[-1:].isalpha():
            ids = self[stripped] + self[word[len(stripped) :]]
        elif not word.isalpha():
            ids = _encode(self._tokenizer, word)
        elif not word.islower():
            ids = self[word.lower()]
        else:
            ids = _pack_ids([token.id for token in self._model.tokenize(word.decode())])
        if len(self) >= _CACHED_WORDS:
            for _ in range(_CACHED_WORDS // 2):
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def encode_block(self, texts: pa.Array) -> list[bytes]:
        """Return each text's packed token ids, with one lookup per distinct word in the batch."""
        words = EncodedWords.of(texts)
        vocab_ids = pa.array(
            [self[word] for word in as_bytes(words.vocabulary)], pa.large_binary()
        )
        offsets = np.searchsorted(words.owners, np.arange(len(texts) + 1))
        ids_per_text = pa.LargeListArray.from_arrays(
            offsets, vocab_ids.take(words.codes)
        )
        return as_bytes(pc.binary_join(ids_per_text, pa.scalar(b"", pa.large_binary())))


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    return _pack_ids(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
