"""Detect training documents that leak benchmark items.

Items are indexed for BM25 with word trigrams (phrases) as terms. Each passage of each document is a
query made up of all phrases that start in it. An item is retrieved when its score reaches the lower
bound for a passage of a verbatim or edited leak, so retrieval has no false negatives. The
surrounding passages are then verified against the item, its question and its answer. Matching
ignores case, punctuation and line breaks, and the documents are not shuffled.
"""

from __future__ import annotations

import logging
import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, concat_ws, make_valid_utf8, sort_array
from xxhash import xxh64_intdigest

from fieldhouse.llm.bm25 import BlockMaxIndex, CollectionStats, compute_term_scores
from fieldhouse.llm.texts import (
    apply_text_udf,
    as_bytes,
    as_strings,
    split_words,
    unique_column_name,
)
from fieldhouse.session import materialize_to_files

log = logging.getLogger(__name__)

# Approximate amount of benchmark text to index and broadcast to the executors at a time.
MAX_INDEX_BYTES = 8 << 20

_PASSAGE_WORDS = 32
_PHRASE_WORDS = 3
_SENTENCE_BREAK = re.compile(r"[.!?]\s+(?=\S)|\n\s*(?=\S)")
_ASCII_PUNCTUATION_TO_SPACE = bytes(
    code if code >= 0x80 or chr(code).isalnum() else ord(" ") for code in range(256)
)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for flagging a leak by long quotation, question or answer overlap, or total overlap.

    A question or answer is leaked if at least `min_overlap` of its words are covered by trigrams
    that also occur in the document. The covered words must number at least `min_words` or make up
    the whole item. The same overlap across question and answer combined also counts as a leak. All
    matches must fall within the smallest window of adjacent passages that can hold the item plus
    `min_words` words. Items with fewer than `shortest_item` words are indistinguishable from
    ordinary prose and are skipped; see `find_unchecked_items`.
    """

    quote_words: int = 13
    min_overlap: float = 0.7
    min_words: int = 10
    shortest_item: int = 5

    @property
    def term_words(self) -> int:
        """Number of words per indexed phrase; every leak contains at least one such phrase."""
        return max(min(_PHRASE_WORDS, self.quote_words, self.shortest_item), 1)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    text: str = "text",
    name: str = "leaks",
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Set the column `name` to an array of the items each document leaks, sorted by item id.

    Each entry has the `item_id`, the best passage's `bm25` score, the `question_overlap` and
    `answer_overlap` from 0 to 1, and the `longest_quote` in words. Clean, null and empty texts get
    an empty array, and texts of any length are searched in full. Duplicate documents get the same
    entries. Other columns pass through.

    `benchmark` must have `item_id` and either `question` and `answer`, or a `text` to be split by
    `split_item`. Null texts are treated as empty and items are deduplicated. A benchmark larger than
    `index_bytes` is hash-partitioned into shards, each with its own index and pass over the
    documents. Scores always use statistics from the full benchmark. A warning is logged if any items
    are too short to check.
    """
    items = materialize_to_files(_prepare_benchmark_items(benchmark, criteria))
    num_unchecked, num_checked, num_phrases, total_bytes = items.selectExpr(
        "count_if(NOT checked)",
        "count_if(checked)",
        "sum(IF(checked, size(phrases), 0))",
        "coalesce(sum(IF(checked, octet_length(question) + octet_length(answer) + 8, 0)), 0)",
    ).first()
    if num_unchecked:
        log.warning(
            "%d benchmark items are too short to look for; see unchecked_items",
            num_unchecked,
        )
    num_shards = math.ceil(total_bytes / index_bytes)
    items = items.where("checked")
    phrase_expr = "explode(array_distinct(phrases)) AS phrase"
    common_phrases = (
        items.selectExpr(phrase_expr).groupBy("phrase").count().where("count > 1")
    )
    leaks_type = (
        f"array<struct<item_id: {dict(items.dtypes)['item_id']}, bm25: double, "
        "question_overlap: double, answer_overlap: double, longest_quote: bigint>>"
    )
    all_leaks_col = unique_column_name(documents, "leaks")
    shard_leaks_col = unique_column_name(documents, "found")
    documents = documents.withColumn(all_leaks_col, array().cast(leaks_type))
    for shard in range(num_shards):
        shard_items = items.where(
            f"pmod(xxhash64(item_id, question, answer), {num_shards}) = {shard}"
        )
        doc_freqs = dict(
            common_phrases.join(
                shard_items.selectExpr(phrase_expr), "phrase", "left_semi"
            ).collect()
        )
        rows = sorted(
            shard_items.select("item_id", "question", "answer").collect(), key=repr
        )
        finder = LeakFinder(
            rows, criteria, (num_checked, num_phrases / num_checked, doc_freqs)
        )
        broadcast_finder = documents.sparkSession.sparkContext.broadcast(finder)
        search_batch = partial(
            _find_leaks_in_batch, shared=broadcast_finder, name=shard_leaks_col
        )
        documents = materialize_to_files(documents) if shard else documents
        documents = apply_text_udf(
            documents,
            make_valid_utf8(text),
            search_batch,
            f"{shard_leaks_col} {leaks_type}",
        )
        documents = documents.withColumn(
            all_leaks_col, concat(all_leaks_col, shard_leaks_col)
        ).drop(shard_leaks_col)
    return documents.withColumn(name, sort_array(all_leaks_col)).drop(all_leaks_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    text: str = "text",
) -> DataFrame:
    """Return the documents in which `find_leaks` finds no leaks, with their columns unchanged."""
    leaks_col = unique_column_name(documents, "verdict")
    annotated = find_leaks(documents, benchmark, criteria, text, leaks_col)
    return annotated.where(F.size(leaks_col) == 0).drop(leaks_col)


def find_unchecked_items(
    benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return the items that are too short to check. Lower `shortest_item` to match them in full."""
    return (
        _prepare_benchmark_items(benchmark, criteria)
        .where("NOT checked")
        .drop("checked", "phrases")
    )


def split_item(text: str) -> tuple[str, str]:
    """Split into (question, answer) after the last question mark, or else before the last sentence."""
    sentence_starts = [match.end() for match in _SENTENCE_BREAK.finditer(text)]
    split_index = text.rfind("?") + 1 or max(sentence_starts, default=len(text))
    return text[:split_index], text[split_index:]


def _prepare_benchmark_items(benchmark: DataFrame, criteria: LeakCriteria) -> DataFrame:
    """Return the distinct items with their `question`, `answer`, `phrases` and `checked` flag."""

    def extract_features(texts: pa.Array) -> dict[str, Sequence]:
        words, text_indices = _tokenize_words(texts)
        items = np.split(
            _hash_words(words), np.searchsorted(text_indices, np.arange(1, len(texts)))
        )
        return {
            "checked": [len(item) >= max(criteria.shortest_item, 1) for item in items],
            "phrases": [_hash_phrases(item, criteria.term_words) for item in items],
        }

    def split_and_extract_features(texts: pa.Array) -> dict[str, Sequence]:
        items = [split_item(text) for text in as_strings(texts)]
        full_texts = pa.array([" ".join(item) for item in items], texts.type)
        return dict(zip(("question", "answer"), zip(*items))) | extract_features(
            full_texts
        )

    columns = (
        ["question", "answer"]
        if {"question", "answer"} <= {*benchmark.columns}
        else ["text"]
    )
    texts = (make_valid_utf8(name).alias(name) for name in columns)
    items = benchmark.select("item_id", *texts).fillna("", columns).distinct()
    features_schema = "checked boolean, phrases array<bigint>"
    if columns == ["text"]:
        split_schema = f"question string, answer string, {features_schema}"
        return apply_text_udf(
            items, "text", split_and_extract_features, split_schema
        ).drop("text")
    return apply_text_udf(
        items, concat_ws(" ", "question", "answer"), extract_features, features_schema
    )


def _find_leaks_in_batch(
    texts: pa.Array, shared: Broadcast, name: str
) -> dict[str, list]:
    return {name: shared.value.leaks(texts)}


@dataclass(frozen=True)
class _BenchmarkItem:
    item_id: object
    terms: np.ndarray
    question_words: int


class LeakFinder:
    """An index of (id, question, answer) items for finding leaks in batches of texts.

    If the items are a shard of a larger benchmark, `global_stats` holds that benchmark's item count,
    mean phrases per item, and the document frequency of each phrase found in more than one item.
    """

    def __init__(
        self,
        rows: Sequence[tuple[object, str, str]],
        criteria: LeakCriteria,
        global_stats: tuple[int, float, dict[int, int]] | None = None,
    ) -> None:
        self._criteria = criteria
        words, text_indices = _tokenize_words(
            pa.array([t for row in rows for t in row[1:]], pa.string())
        )
        encoded = words.dictionary_encode()
        self._vocabulary = encoded.dictionary
        terms = encoded.indices.to_numpy()
        # The last hash is a sentinel for out-of-vocabulary words.
        self._hashes = np.append(_hash_words(self._vocabulary), 0)
        offsets = np.searchsorted(text_indices, np.arange(2 * len(rows) + 1)).tolist()
        self._items = [
            _BenchmarkItem(row[0], terms[start:end], answer_start - start)
            for row, start, answer_start, end in zip(
                rows, offsets[::2], offsets[1::2], offsets[2::2]
            )
            if end - start >= max(criteria.shortest_item, 1)
        ]
        if not self._items:
            return
        keys = [self._keys(item.terms) for item in self._items]
        phrase_ids, phrases = pd.factorize(np.concatenate(keys))
        self._phrases = pd.Index(phrases)
        self._contents = np.split(phrase_ids, np.cumsum([*map(len, keys)])[:-1])
        if global_stats:
            doc_freqs = np.array(
                [global_stats[2].get(phrase, 1) for phrase in phrases.tolist()]
            )
            global_stats = CollectionStats(*global_stats[:2], doc_freqs)
        self._scores = compute_term_scores(self._contents, global_stats)
        thresholds = [*map(self._threshold, self._items, self._scores)]
        self._index = BlockMaxIndex(self._contents, self._scores, thresholds)

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return one entry per leaked item for each text, using the best-matching window."""
        leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
        if not self._items:
            return leaks
        words, text_indices = _tokenize_words(texts)
        terms = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        # Id of the phrase starting at each word, or -1 if it has no postings.
        phrase_ids = self._phrases.get_indexer(self._keys(terms))
        phrase_ids[
            text_indices[: len(phrase_ids)]
            != text_indices[self._criteria.term_words - 1 :]
        ] = -1

        best_matches: defaultdict[tuple[int, int], tuple] = defaultdict(
            lambda: ((), 0.0)
        )
        verify = cache(
            lambda item_idx, lo, hi: self._verify(
                self._items[item_idx], terms[lo:hi].tolist()
            )
        )
        for start, item_idx in self._retrieve(phrase_ids, text_indices, offsets):
            text_idx, window_size = (
                int(text_indices[start]),
                self._span(self._items[item_idx]) * _PASSAGE_WORDS,
            )
            window_starts = range(
                start, max(start - window_size, offsets[text_idx] - 1), -_PASSAGE_WORDS
            )
            matches = (
                verify(item_idx, pos, min(pos + window_size, offsets[text_idx + 1]))
                for pos in window_starts
            )
            if evidence := max(filter(None, matches), default=None):
                passage = phrase_ids[
                    start : min(start + _PASSAGE_WORDS, offsets[text_idx + 1])
                ]
                score = float(
                    self._scores[item_idx][
                        np.isin(self._contents[item_idx], passage)
                    ].sum()
                )
                prev_best = best_matches[text_idx, item_idx]
                best_matches[text_idx, item_idx] = max(prev_best[0], evidence), max(
                    prev_best[1], score
                )
        for (text_idx, item_idx), (evidence, score) in best_matches.items():
            leaks[text_idx].append((self._items[item_idx].item_id, score, *evidence))
        return leaks

    def _keys(self, terms: np.ndarray) -> np.ndarray:
        return _hash_phrases(self._hashes[terms], self._criteria.term_words)

    def _span(self, item: _BenchmarkItem) -> int:
        """Return the number of passages needed to hold the item plus `min_words` at any offset."""
        return 1 + math.ceil(
            (len(item.terms) + self._criteria.min_words - 1) / _PASSAGE_WORDS
        )

    def _threshold(self, item: _BenchmarkItem, scores: np.ndarray) -> float:
        """Return a lower bound on the score of a leak's best passage.

        In the worst case, a leak consists of the fewest and lowest-scoring phrases that qualify,
        spread evenly across the passages it can span.
        """
        criteria = self._criteria
        num_words = len(item.terms)
        part_sizes = item.question_words, num_words - item.question_words
        short_part_words = sum(size for size in part_sizes if size < _PHRASE_WORDS)
        min_leaked_words = min(criteria.min_words, num_words) - short_part_words
        required_per_part = [
            self._needed(size, min_leaked_words)
            for size in part_sizes
            if size >= _PHRASE_WORDS
        ]
        min_matched_words = min(
            [self._needed(num_words, criteria.shortest_item), *required_per_part]
        )
        min_phrases = (
            math.ceil(min_matched_words / _PHRASE_WORDS) if min_leaked_words > 0 else 1
        )
        quote_phrases = criteria.quote_words - criteria.term_words + 1
        return np.sort(scores)[
            : max(min(min_phrases, quote_phrases), 1)
        ].sum() / self._span(item)

    def _needed(self, num_words: int, minimum: int) -> int:
        """Return how many of `num_words` must match to reach `min_overlap`, at least `minimum`."""
        return max(math.ceil(self._criteria.min_overlap * num_words - 1e-9), minimum)

    def _retrieve(
        self, phrase_ids: np.ndarray, text_indices: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return (passage start, item index) for every candidate item retrieved by a passage."""
        positions = np.flatnonzero(phrase_ids >= 0)
        passage_starts = (
            positions - (positions - offsets[text_indices[positions]]) % _PASSAGE_WORDS
        )
        pairs = np.unique(passage_starts << 32 | phrase_ids[positions])
        return (hit[:2] for hit in self._index.search(pairs >> 32, pairs & 0xFFFFFFFF))

    def _verify(
        self, item: _BenchmarkItem, window: list[int]
    ) -> tuple[float, float, int] | None:
        """Return (question overlap, answer overlap, longest quote) for a leak, otherwise None."""
        criteria = self._criteria
        terms = item.terms.tolist()
        parts = terms[: item.question_words], terms[item.question_words :]
        overlap_counts = [_count_overlapping_words(part, window) for part in parts]
        overlaps = [
            count / max(len(part), 1)
            for count, part in zip(overlap_counts, parts, strict=True)
        ]
        leaked_words = sum(
            count
            for count, ratio in zip(overlap_counts, overlaps)
            if ratio >= criteria.min_overlap
        )
        total_overlap_count = _count_overlapping_words(terms, window)
        longest_quote = _longest_match_length(terms, window)
        if longest_quote >= criteria.term_words and (
            longest_quote >= criteria.quote_words
            or leaked_words >= min(criteria.min_words, len(terms))
            or total_overlap_count >= self._needed(len(terms), criteria.shortest_item)
        ):
            return *overlaps, longest_quote
        return None


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize into lowercase alphanumeric runs, or single characters for Han and kana scripts."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]+", " "
    )
    texts = pc.replace_substring_regex(
        texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    normalized = [
        text.translate(_ASCII_PUNCTUATION_TO_SPACE) for text in as_bytes(texts)
    ]
    return split_words(pa.array(normalized, pa.large_binary()).view(pa.large_string()))


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, as_bytes(words)), np.uint64).view(np.int64)


def _hash_phrases(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of the phrase starting at each position."""
    keys = np.zeros(max(len(hashes) - width + 1, 0), np.int64)
    for offset in range(width):
        keys = keys * 1_000_003 + hashes[offset : offset + len(keys)]
    return keys


def _phrases(terms: list[int], width: int) -> Iterator[tuple[int, ...]]:
    return zip(*(terms[start:] for start in range(width)), strict=False)


def _count_overlapping_words(part: list[int], window: list[int]) -> int:
    """Count the words of `part` covered by phrases also in `window`. A short part is one phrase."""
    width = min(_PHRASE_WORDS, len(part))
    common = set(_phrases(part, width)).intersection(_phrases(window, width))
    if not common:
        return 0
    starts = [
        start for start, phrase in enumerate(_phrases(part, width)) if phrase in common
    ]
    return len({start + offset for start in starts for offset in range(width)})


def _longest_match_length(terms: list[int], window: list[int]) -> int:
    positions = defaultdict(list)
    for pos, term in enumerate(terms):
        positions[term].append(pos)
    longest, run_lengths = 0, {}
    for term in window:
        run_lengths = {
            pos: run_lengths.get(pos - 1, 0) + 1 for pos in positions.get(term, ())
        }
        if run_lengths:
            longest = max(longest, *run_lengths.values())
    return longest
