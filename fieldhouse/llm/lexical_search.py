"""Exact top-k BM25 search with integer scores, over an index of hashed max-sketches.

A term is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Given N
non-empty documents, L tokens in the corpus and n tokens in a document, its score for a query is

    the sum over the query's distinct terms of weight * impact, where
    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    impact = 10^9 * tf // (1000 * tf + K1_TENTHS * (100 - B_PERCENT + B_PERCENT * n * N // L))

The index has one row per document: its terms, their impacts and a sketch of both. Each query batch
looks up its terms in a block of sketches to get an upper bound on every score. Each query then
rescores documents exactly, highest bound first, until the next bound is below its k-th best score.
Bounds never underestimate and the number of candidates is not capped, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, desc
from pyspark.sql.pandas.types import to_arrow_type

from fieldhouse.llm import max_sketch
from fieldhouse.llm.texts import EncodedWords, blocks
from fieldhouse.operators.frames import create_literal_df, union_all
from fieldhouse.operators.sequence import top_n_per_group
from fieldhouse.session import (
    new_scratch_path,
    distribute_package,
    short_lived_shuffles,
    materialize_to_files,
)

DEFAULT_TOP_K = 10
K1_TENTHS = 8
B_PERCENT = 90
# Bytes of query text sent to the executors per batch. Each batch costs one scan of the index.
QUERY_BATCH_BYTES = 1 << 19

_QUERY_OVERHEAD_BYTES = 64
# Blocks are sized so that the term-by-document and query-by-document matrices fit this many cells.
_TABLE_CELLS = 1 << 22
# Sentinel key for the corpus totals N and L. Terms are never empty, so it cannot collide with one.
_ALL_TERMS_KEY = ""
_SEPARATORS_AS_SPACES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class SketchIndex:
    """A persisted index: `sketches` has one row per document and `frequencies` one per term."""

    sketches: DataFrame
    frequencies: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SketchIndex:
        """Load the index that `build_index` wrote to `folder`."""
        return cls(
            *(spark.read.parquet(f"{folder}/{name}") for name in cls.__annotations__)
        )


@dataclass(frozen=True)
class Postings:
    """Each text's distinct terms (`sizes` per text) as `codes` into `vocabulary`, with their tf."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Postings:
        """Tokenize each text in full and count its terms. Null texts have no terms."""
        lowered = pc.ascii_lower(texts.fill_null(""))
        _, offsets, data = lowered.buffers()
        normalized = pa.py_buffer(data.to_pybytes().translate(_SEPARATORS_AS_SPACES))
        words = EncodedWords.of(
            pa.Array.from_buffers(lowered.type, len(texts), [None, offsets, normalized])
        )
        pairs, counts = np.unique(words.owners << 32 | words.codes, return_counts=True)
        sizes = np.bincount(pairs >> 32, minlength=len(texts))
        lengths = np.bincount(words.owners, minlength=len(texts))
        return cls(
            words.vocabulary.cast(pa.string()),
            pairs & 0xFFFFFFFF,
            counts,
            sizes,
            lengths,
        )


def build_index(documents: DataFrame, folder: str | None = None) -> SketchIndex:
    """Index the terms of each `text` by `doc_id`, writing to a new `folder` on shared storage.

    The input is scanned twice, to count terms and to build sketches, and only pre-aggregated term
    counts are shuffled. Texts are never truncated. Texts that are null or have no terms can never
    match and are skipped. Duplicate rows are indexed as separate documents. Other columns are
    ignored, and empty input produces an empty index.
    """
    spark = documents.sparkSession
    distribute_package(spark)
    folder = folder or new_scratch_path(spark, "sketch-index")
    partial_counts = documents.select("text").mapInArrow(
        _count_terms, "term string, df long, uses long"
    )
    frequencies = partial_counts.groupBy("term").agg(
        F.sum("df").alias("df"), F.sum("uses").alias("uses")
    )
    with short_lived_shuffles(spark):
        frequencies.sortWithinPartitions("term").write.parquet(f"{folder}/frequencies")
    totals = (
        spark.read.parquet(f"{folder}/frequencies")
        .where(col("term") == _ALL_TERMS_KEY)
        .first()
    )
    _, num_docs, total_tokens = totals or (_ALL_TERMS_KEY, 0, 0)

    def index_partition(batches: Batches) -> Batches:
        for batch in batches:
            for block in blocks(batch.column(1)):
                yield _build_index_rows(*batch[block].columns, num_docs, total_tokens)

    input_df = documents.select("doc_id", "text")
    schema = (
        f"doc_id {input_df.dtypes[0][1]}, terms string, impacts binary, sketch binary"
    )
    input_df.mapInArrow(index_partition, schema).write.parquet(f"{folder}/sketches")
    return SketchIndex.load(spark, folder)


def search(
    index: SketchIndex,
    queries: DataFrame,
    top_k: int = DEFAULT_TOP_K,
    batch_bytes: int = QUERY_BATCH_BYTES,
) -> DataFrame:
    """Return the `rank`, `doc_id` and `score` of the `top_k` documents for each query `item_id`.

    Only positive scores are returned. Ties are broken by ascending id, nulls last, and duplicate
    documents are ranked separately. Rows with the same `item_id`, including null, form one query
    with the terms of all their `text` values; a query without terms returns no rows. `batch_bytes`
    limits how much query text is sent to the executors at once and does not affect the result.
    """
    spark = queries.sparkSession
    distribute_package(spark)
    queries = queries.select("item_id", "text")
    schema = f"item_id {queries.dtypes[0][1]}, doc_id {index.sketches.dtypes[0][1]}, score bigint"
    sort_order = [desc("score"), asc_nulls_last("doc_id")]

    def search_batch(ids: pa.Array, query_postings: Postings) -> DataFrame:
        weights = _weights(index.frequencies, query_postings.vocabulary)

        def rank_partition(batches: Batches) -> Batches:
            ranking = TopKRanking(query_postings, weights, top_k)
            for batch in batches:
                ranking.read(batch)
            if ranking.leaders:
                hits = ranking.leaders.set_column(
                    0, "item_id", ids.take(ranking.leaders["query"])
                )
                yield from hits.to_batches()

        candidates_df = index.sketches.mapInArrow(rank_partition, schema)
        return materialize_to_files(
            top_n_per_group(candidates_df, ["item_id"], sort_order, top_k, "rank")
        )

    empty_df = create_literal_df(spark, [], f"{schema}, rank int")
    result_dfs = (
        search_batch(*batch) for batch in _iter_query_batches(queries, batch_bytes)
    )
    return union_all([empty_df, *result_dfs]).select(
        "item_id", "rank", "doc_id", "score"
    )


class TopKRanking:
    """Track a query batch's top-k results (`leaders`) over the index rows one task has read."""

    def __init__(self, queries: Postings, weights: np.ndarray, top_k: int) -> None:
        self.leaders: pa.Table | None = None
        self.rescored = 0
        self._queries, self._results = queries, top_k
        self._hashes = max_sketch.hash_terms(queries.vocabulary)
        self._weights = weights[queries.codes]
        self._starts = np.cumulative_sum(queries.sizes, include_initial=True)
        self._thresholds = np.ones(len(queries.sizes), np.int64)

    def read(self, rows: pa.RecordBatch) -> None:
        """Update the top-k results with a batch of index rows."""
        block_size = max(
            _TABLE_CELLS // max(len(self._queries.vocabulary), len(self._thresholds)), 1
        )
        for start in range(0, len(rows), block_size):
            self._read_block(rows[start : start + block_size])

    def upper_bounds(self, sketches: pa.Array) -> np.ndarray:
        """Return an upper bound on the score of every (query, document) pair."""
        term_bounds = max_sketch.estimate_upper_bounds(sketches, self._hashes)
        codes = self._queries.codes
        # float64 represents these sums exactly and multiplies faster than integers.
        weights = self._weights.astype(np.float64)
        quantized_bounds = [
            weights[a:b] @ term_bounds[codes[a:b]] for a, b in pairwise(self._starts)
        ]
        return np.array(quantized_bounds, np.int64) * max_sketch.IMPACT_UNIT

    def _read_block(self, rows: pa.RecordBatch) -> None:
        """Rescore candidates in chunks by descending upper bound, for all queries at once."""
        bounds = self.upper_bounds(rows["sketch"])
        doc_order = np.argsort(-bounds, axis=1)
        impacts = np.zeros((len(rows), len(self._queries.vocabulary)), np.uint32)
        is_decoded = np.zeros(len(rows), bool)
        start = 0
        max_chunk_size = max(_TABLE_CELLS // 4 // max(len(self._weights), 1), 1)
        while start < len(rows):
            chunk = doc_order[
                :, start : start + min(max(start, self._results), max_chunk_size)
            ]
            is_candidate = (
                np.take_along_axis(bounds, chunk, 1) >= self._thresholds[:, None]
            )
            query_indices = np.nonzero(is_candidate)[0]
            doc_indices = chunk[is_candidate]
            if not len(query_indices):
                break
            to_decode = np.unique(doc_indices[~is_decoded[doc_indices]])
            self._decode(rows, to_decode, impacts)
            is_decoded[to_decode] = True
            scores = self._exact_scores(query_indices, doc_indices, impacts)
            self._admit(query_indices, rows["doc_id"].take(doc_indices), scores)
            start += chunk.shape[1]

    def _decode(
        self, rows: pa.RecordBatch, doc_indices: np.ndarray, impacts: np.ndarray
    ) -> None:
        """Fill `impacts` with exact values for the query terms, matched by text, not by hash."""
        terms = pc.split_pattern(rows["terms"].take(doc_indices), " ")
        codes = (
            pc.index_in(terms.flatten(), self._queries.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        matches = np.flatnonzero(codes >= 0)
        matched_docs = doc_indices[pc.list_parent_indices(terms).to_numpy()[matches]]
        values = max_sketch.from_binary_array(rows["impacts"].take(doc_indices), "<u4")
        impacts[matched_docs, codes[matches]] = values[matches]

    def _exact_scores(
        self, query_indices: np.ndarray, documents: np.ndarray, impacts: np.ndarray
    ) -> np.ndarray:
        self.rescored += len(query_indices)
        sizes = self._queries.sizes[query_indices]
        offsets = np.cumsum(sizes) - sizes
        term_indices = np.arange(sizes.sum()) + np.repeat(
            self._starts[query_indices] - offsets, sizes
        )
        term_impacts = impacts[
            np.repeat(documents, sizes), self._queries.codes[term_indices]
        ]
        return np.add.reduceat(term_impacts * self._weights[term_indices], offsets)

    def _admit(
        self, query_indices: np.ndarray, ids: pa.Array, scores: np.ndarray
    ) -> None:
        candidates = pa.table({"query": query_indices, "doc_id": ids, "score": scores})
        candidates = candidates.filter(scores >= self._thresholds[query_indices])
        merged = (
            pa.concat_tables([self.leaders, candidates]) if self.leaders else candidates
        )
        sort_keys = [
            ("query", "ascending"),
            ("score", "descending"),
            ("doc_id", "ascending"),
        ]
        merged = merged.sort_by(sort_keys)
        query_indices = merged["query"].to_numpy()
        scores = merged["score"].to_numpy()
        ranks = np.arange(1, len(merged) + 1) - np.searchsorted(
            query_indices, query_indices
        )
        is_kth = ranks == self._results
        self._thresholds[query_indices[is_kth]] = scores[is_kth]
        self.leaders = merged.filter(ranks <= self._results)


def _count_terms(batches: Batches) -> Batches:
    """Yield each term's document frequency and total occurrences, aggregated per batch."""

    def count_block(texts: pa.Array) -> pa.Table:
        postings = Postings.of(texts)
        occurrences = np.bincount(postings.codes, postings.counts).astype(np.int64)
        return pa.table(
            {
                "term": pa.concat_arrays(
                    [postings.vocabulary, pa.array([_ALL_TERMS_KEY])]
                ),
                "df": np.append(
                    np.bincount(postings.codes), np.count_nonzero(postings.sizes)
                ),
                "uses": np.append(occurrences, occurrences.sum()),
            }
        )

    for texts in (batch.column(0) for batch in batches):
        counts = pa.concat_tables(count_block(texts[block]) for block in blocks(texts))
        per_term = counts.group_by("term", use_threads=False)
        sums = per_term.aggregate([("df", "sum"), ("uses", "sum")])
        yield from sums.rename_columns(counts.column_names).to_batches()


def _build_index_rows(
    ids: pa.Array, texts: pa.Array, num_docs: int, total_tokens: int
) -> pa.RecordBatch:
    postings = Postings.of(texts)
    # Use Python integers because the product can overflow 64 bits on a large corpus.
    relative_lengths = (
        B_PERCENT * num_docs * postings.lengths.astype(object) // max(total_tokens, 1)
    )
    length_norms = np.repeat(
        K1_TENTHS * (100 - B_PERCENT + relative_lengths.astype(np.int64)),
        postings.sizes,
    )
    impacts = (
        max_sketch.MAX_IMPACT
        * 1000
        * postings.counts
        // (1000 * postings.counts + length_norms)
    )
    offsets = np.cumulative_sum(postings.sizes, dtype=np.int32, include_initial=True)
    terms = pa.ListArray.from_arrays(offsets, postings.vocabulary.take(postings.codes))
    hashes = max_sketch.hash_terms(postings.vocabulary).take(postings.codes, axis=1)
    columns = {
        "doc_id": ids,
        "terms": pc.binary_join(terms, " "),
        "impacts": max_sketch.to_binary_array(impacts.astype("<u4"), postings.sizes),
        "sketch": max_sketch.build_sketches(hashes, impacts, postings.sizes),
    }
    return pa.record_batch(columns).filter(postings.sizes > 0)


def _iter_query_batches(
    queries: DataFrame, limit: int
) -> Iterator[tuple[pa.Array, Postings]]:
    """Yield query ids and postings in batches of about `limit` bytes, never splitting a query."""
    id_type = to_arrow_type(queries.schema[0].dataType)
    distinct_df = queries.where("text IS NOT NULL").distinct().repartition("item_id")
    texts, batch_bytes = {}, 0
    for item_id, group in groupby(
        distinct_df.sortWithinPartitions("item_id").toLocalIterator(), itemgetter(0)
    ):
        texts[item_id] = " ".join(text for _, text in group)
        batch_bytes += len(texts[item_id].encode()) + _QUERY_OVERHEAD_BYTES
        if batch_bytes >= limit:
            yield pa.array(list(texts), id_type), Postings.of(pa.array(texts.values()))
            texts, batch_bytes = {}, 0
    if texts:
        yield pa.array(list(texts), id_type), Postings.of(pa.array(texts.values()))


def _weights(frequencies: DataFrame, terms: pa.Array) -> np.ndarray:
    """Return each term's IDF weight. Terms come from one batch, which limits the broadcast size."""
    terms = pa.concat_arrays([terms, pa.array([_ALL_TERMS_KEY])])
    query_terms = pa.table({"term": terms, "code": np.arange(len(terms))})
    matched_df = frequencies.join(
        broadcast(frequencies.sparkSession.createDataFrame(query_terms)), "term"
    )
    doc_freqs = dict(matched_df.select("code", "df").collect())
    num_docs = doc_freqs.pop(len(terms) - 1, 0)
    weights = np.zeros(len(terms) - 1, np.int64)
    for code, doc_freq in doc_freqs.items():
        weights[code] = math.floor(
            1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1))
        )
    return weights
