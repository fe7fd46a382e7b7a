"""Document-level text statistics, and sampling of labelled examples for training quality models.

Words are delimited by ASCII whitespace. Lines are delimited by line feeds, and blank lines are
ignored. No statistic depends on a language or a word list.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr

from fieldhouse.llm.texts import EncodedWords, apply_text_udf, as_bytes, run_start_mask

SAMPLE_ROWS = 50_000
REPEAT_WINDOW = 8

# Bytes counted by each character class. Each non-ASCII UTF-8 character has exactly one lead byte.
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
_CHARACTER_CLASSES = {
    "word_chars": bytes(range(0x80)).translate(None, string.whitespace.encode())
    + _UTF8_LEAD_BYTES,
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_letters": string.ascii_letters.encode() + _UTF8_LEAD_BYTES,
    "n_punctuation": string.punctuation.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".,;:",
    "n_exclamations": b"!?",
}
_CLASS_MEMBERS = np.array(
    [
        [byte in members for members in _CHARACTER_CLASSES.values()]
        for byte in range(256)
    ],
    np.int64,
)

_LINE_COUNTS = ("n_lines", "n_dup_lines")
_WORD_COUNTS = (
    "n_words",
    "n_short_words",
    "longest_word",
    "n_echoes",
    "n_recurring_words",
    "n_recurring_pairs",
    "n_repeat_words",
)
COUNT_NAMES = (*_WORD_COUNTS, *_LINE_COUNTS, *_CHARACTER_CLASSES)

# Quality model features, as (numerator count, optional denominator count).
FEATURES = {
    "words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "longest_word": ("longest_word", None),
    "short_word_share": ("n_short_words", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "echo_share": ("n_echoes", "n_words"),
    "recurring_word_share": ("n_recurring_words", "n_words"),
    "recurring_pair_share": ("n_recurring_pairs", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
}


def with_text_counts(
    documents: DataFrame, name: str, text_col: str = "text"
) -> DataFrame:
    """Add a struct column `name` with the counts in `COUNT_NAMES`, all 0 for a null text.

    - `word_chars`: code points in words; `n_symbols`: characters in `#*$%&|<>`.
    - `n_dup_lines`: lines that duplicate an earlier line.
    - `n_short_words`: words of up to three characters; `n_echoes`: words equal to the previous one.
    - `n_recurring_words`, `n_recurring_pairs`: positions whose word or bigram occurs at least twice.
    - `n_repeat_words`: words covered by a repeated 8-gram, including its first occurrence.
    """
    fields_ddl = ", ".join(f"{field}: bigint" for field in COUNT_NAMES)

    def count_batch(texts: pa.Array) -> dict[str, pa.Array]:
        counts = compute_text_counts(texts)
        return {
            name: pa.StructArray.from_arrays(
                [counts[field] for field in COUNT_NAMES], COUNT_NAMES
            )
        }

    return apply_text_udf(
        documents, text_col, count_batch, f"{name} struct<{fields_ddl}>"
    )


def feature(name: str, counts_col: str) -> Column:
    """Compute one of the `FEATURES` as a double from the struct `counts_col`. 0 / 0 yields 0."""
    numerator, denominator = FEATURES[name]
    divisor_sql = f"greatest({counts_col}.{denominator}, 1)" if denominator else "1"
    return expr(f"{counts_col}.{numerator} / {divisor_sql}")


def build_feature_matrix(texts: pa.Array) -> np.ndarray:
    """Build a matrix with one row per text in the batch and one column per entry in `FEATURES`."""
    counts = compute_text_counts(texts)
    ratios = FEATURES.values()
    return np.column_stack(
        [counts[num] / np.maximum(counts.get(denom, 1), 1) for num, denom in ratios]
    )


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute every count in `COUNT_NAMES` for a batch of texts."""
    encoded = as_bytes(texts)
    histograms = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in encoded
    ]
    char_counts = (np.array(histograms) @ _CLASS_MEMBERS).T
    line_counts = np.array([_count_lines(text) for text in encoded]).T
    return {
        **_count_words(EncodedWords.of(texts), len(texts)),
        **dict(zip(_LINE_COUNTS, line_counts, strict=True)),
        **dict(zip(_CHARACTER_CLASSES, char_counts, strict=True)),
    }


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _count_words(words: EncodedWords, num_texts: int) -> dict[str, np.ndarray]:
    def count_per_text(selector: np.ndarray | slice) -> np.ndarray:
        return np.bincount(words.owners[selector], minlength=num_texts)

    lengths = pc.utf8_length(words.vocabulary).to_numpy().astype(np.int64)[words.codes]
    max_lengths = np.zeros(num_texts, np.int64)
    np.maximum.at(max_lengths, words.owners, lengths)
    repeated_starts = dict(_find_repeated_ngrams(words))
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts[REPEAT_WINDOW] + offset] = True
    return {
        "n_words": count_per_text(slice(None)),
        "n_short_words": count_per_text(lengths <= 3),
        "longest_word": max_lengths,
        "n_echoes": count_per_text(~run_start_mask(words.owners, words.codes)),
        "n_recurring_words": count_per_text(repeated_starts[1]),
        "n_recurring_pairs": count_per_text(repeated_starts[2]),
        "n_repeat_words": count_per_text(is_repeated),
    }


def _find_repeated_ngrams(words: EncodedWords) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (n, start positions) of the n-grams repeated within a text, for n = 1, 2, 4 and 8.

    Uses prefix doubling: an n-gram can repeat only if both halves do, so each round checks only
    the positions left by the previous one. Equal n-grams share an ID only within the same text,
    so an n-gram that spans two texts is always unique.
    """
    starts = np.arange(len(words.codes))
    keys = words.owners << 32 | words.codes
    width = 1
    while width <= REPEAT_WINDOW:
        ngram_ids = pd.factorize(keys)[0]
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        yield width, starts
        id_by_position = np.full(len(words.codes) + width, -1)
        id_by_position[starts] = ngram_ids
        next_ids = id_by_position[starts + width]
        both_repeat = next_ids >= 0
        starts = starts[both_repeat]
        keys = ngram_ids[both_repeat] << 32 | next_ids[both_repeat]
        width *= 2


@dataclass(frozen=True)
class LabelledExamples:
    """Training data: a `features` matrix with columns in `FEATURES` order, and `good` labels."""

    features: np.ndarray
    good: np.ndarray


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> LabelledExamples:
    """Sample at most `sample_rows` labelled documents (`doc_id`, `text`) and compute their features.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad); other values, null IDs and unknown
    IDs are ignored. IDs are deduplicated, and an ID with conflicting labels is treated as bad.
    Sampling uses a hash of the ID, so it is independent of row order and partitioning.
    """
    labelled_ids = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("min(quality) = 1 AS good"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("lot", expr("shiftrightunsigned(xxhash64(doc_id), 1) / pow(2, 63)"))
    )
    # Pre-filter to limit the input to the single task that selects the lowest hash values.
    candidates = labelled_ids.where(
        col("lot") <= 2 * sample_rows / max(labelled_ids.count(), 1)
    )
    sampled_ids = candidates.orderBy("lot", "doc_id").limit(sample_rows)
    texts = documents.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id")
    sample = (
        with_text_counts(texts, "counts")
        .groupBy("lot", "doc_id", "good")
        .agg(
            F.min(array(*(feature(name, "counts") for name in FEATURES))).alias(
                "features"
            )
        )
        .toArrow()
        .sort_by([("lot", "ascending"), ("doc_id", "ascending")])
    )
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
    return LabelledExamples(features, sample["good"].to_numpy())
