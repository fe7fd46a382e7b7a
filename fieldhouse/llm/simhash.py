"""SimHash near-duplicate detection: link texts whose fingerprints are close in Hamming distance.

The search is exact and runs on distinct fingerprints, so exact duplicates add no search cost:

1. Two fingerprints within distance d match on at least one of d + 1 bands of their bits. Each
   fingerprint goes into one bucket per band. Oversized buckets are split recursively on their
   remaining bits.
2. Buckets are hashed into cells of a few thousand fingerprints. A `GrayIndex` per cell finds its
   edges and returns only enough of them to preserve connectivity.
3. Connected components are computed over the edges from all cells.
"""

from __future__ import annotations

import math
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, row_number, struct, xxhash64
from xxhash import xxh64_digest

from fieldhouse.llm.gray_index import GrayIndex
from fieldhouse.llm.texts import apply_text_udf, as_bytes, unique_column_name
from fieldhouse.operators.components import connected_components
from fieldhouse.operators.conflicts import keep_first_per_key
from fieldhouse.operators.frames import union_all
from fieldhouse.operators.joins import lookup
from fieldhouse.session import distribute_package, materialize_to_files

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 20_000

_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000
_CELL_SIZE = 4096


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each document (`doc_id`, `text`).

    `component_id` is the smallest ID in the document's connected component, including its own.
    Null texts and texts with no words have fingerprint 0 and are matched like any other. Duplicate
    rows and IDs each produce an output row. Rows with a null ID are matched too, but `component_id`
    is null only if every ID in the component is null. Other columns are ignored.
    """
    fingerprints = _materialize_fingerprints(
        documents.select("doc_id", "text"), shingle_words
    )
    clustered = materialize_to_files(
        with_fingerprint_components(fingerprints, max_distance)
    )
    component_ids = clustered.groupBy("family").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup(clustered, component_ids, "family").drop("family")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to one row per component, keeping the full row with the smallest `doc_id`.

    A null ID is kept only if its component has no other ID. Of duplicate rows, only one is kept.
    All null texts and texts with no words belong to one component. The texts are joined only with
    the keys that have rows to drop, in a join that Spark can split, and only duplicate rows are
    ranked.
    """
    key_col = unique_column_name(documents, "row")
    row_number_col = unique_column_name(documents, "turn")
    keyed = documents.withColumn(
        key_col, struct("doc_id", xxhash64("text").alias("text_hash"))
    )
    fingerprints = _materialize_fingerprints(
        keyed.select(key_col, "text"), shingle_words
    )
    key_counts = (
        with_fingerprint_components(fingerprints, max_distance)
        .groupBy("family", key_col)
        .count()
    )
    canonical_keys = keep_first_per_key(
        key_counts, ["family"], [col(key_col)["doc_id"].asc_nulls_last(), key_col]
    )
    duplicate_keys = materialize_to_files(
        lookup(
            key_counts,
            canonical_keys.select(key_col, lit(True).alias("stays")),
            key_col,
            "left",
        )
        .filter("stays IS NULL OR count > 1")
        .select(key_col, "stays")
    )
    repeated_canonical_keys = materialize_to_files(duplicate_keys.filter("stays"))
    unique_rows = lookup(keyed, duplicate_keys, key_col, "left_anti")
    deduplicated_rows = (
        lookup(keyed, repeated_canonical_keys, key_col, "left_semi")
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(col(row_number_col) == 1)
    )
    return unique_rows.union(deduplicated_rows.drop(row_number_col)).drop(key_col)


def with_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, text_col: str = "text"
) -> DataFrame:
    """Add a `fingerprint` column with each text's 64-bit SimHash as a bigint."""

    def fingerprint_batch(texts: pa.Array) -> dict[str, list[int]]:
        return {
            "fingerprint": [
                compute_simhash(text, shingle_words) for text in as_bytes(texts)
            ]
        }

    return apply_text_udf(documents, text_col, fingerprint_batch, "fingerprint bigint")


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash: the bitwise strict majority of the shingles' XXH64 hashes.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased and joined by spaces. Repeated
    shingles count once per occurrence. A text with fewer words forms a single shingle.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxh64_digest, map(b" ".join, zip(*shifted_words, strict=False)), repeat(_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def with_fingerprint_components(
    df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add `family`, the representative fingerprint of each row's connected component.

    `df` is read twice. `max_bucket_size` only limits the comparisons per task; it does not affect
    the result.
    """
    if max_distance < 0 or 2**max_distance > max_bucket_size:
        raise ValueError(
            "max_distance must lie between 0 and the binary logarithm of bucket_limit"
        )
    distribute_package(df.sparkSession)
    distinct_fingerprints = materialize_to_files(df.select("fingerprint").distinct())
    bucketed, num_rows = _assign_buckets(
        distinct_fingerprints, max_distance + 1, max_bucket_size
    )

    def find_edges(cell: pa.Table) -> pa.Table:
        index = GrayIndex(np.unique(cell["fingerprint"].to_numpy()).view(np.uint64))
        members = index.codes.view(np.int64)
        representatives = members[index.leaders(max_distance)]
        return pa.table(
            {
                "a": members[members != representatives],
                "b": representatives[members != representatives],
            }
        )

    num_cells = max(math.ceil(num_rows / _CELL_SIZE), 1)
    # Materialize first: finding and contracting edges in one task needs two Python workers per core.
    edges = materialize_to_files(
        bucketed.selectExpr(
            f"pmod(xxhash64(mask, bits), {num_cells}) AS cell", "fingerprint"
        )
        .groupBy("cell")
        .applyInArrow(find_edges, "a bigint, b bigint")
    )
    components = materialize_to_files(
        connected_components(edges).toDF("fingerprint", "family")
    )
    joined = lookup(df, components, "fingerprint", "left")
    return joined.withColumn("family", coalesce("family", "fingerprint"))


def _materialize_fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    return materialize_to_files(with_fingerprints(texts, shingle_words).drop("text"))


def _assign_buckets(
    distinct_fingerprints: DataFrame, num_bands: int, limit: int
) -> tuple[DataFrame, int]:
    """Return the bucket assignments (`fingerprint`, `mask`, masked `bits`) and their row count.

    Any two fingerprints that differ in fewer than `num_bands` bits share a bucket (`mask`, `bits`).
    Splitting terminates because a bucket with r bits outside its mask has at most 2^r members.
    """
    pending = distinct_fingerprints.selectExpr("fingerprint", "0L AS mask")
    pending_counts = {0: distinct_fingerprints.count()}
    completed, num_rows = [], pending_counts[0]
    while True:
        num_rows += (num_bands - 1) * sum(pending_counts.values())
        mask_map_sql = ", ".join(
            f"{mask}L, {_refine_masks_sql(mask, num_bands)}" for mask in pending_counts
        )
        pending = pending.selectExpr(
            "fingerprint", f"explode(map({mask_map_sql})[mask]) AS mask"
        )
        pending = pending.withColumn("bits", expr("fingerprint & mask"))
        oversized = materialize_to_files(
            pending.groupBy("mask", "bits").count().filter(f"count > {limit}")
        )
        pending_counts = dict(oversized.groupBy("mask").sum("count").collect())
        if not pending_counts:
            return union_all([*completed, pending]), num_rows
        completed.append(lookup(pending, oversized, ["mask", "bits"], "left_anti"))
        pending = materialize_to_files(
            lookup(pending, oversized, ["mask", "bits"], "left_semi")
        )


def _refine_masks_sql(mask: int, num_bands: int) -> str:
    """Build a SQL array of `num_bands` masks, each extending `mask` by one band of its unset bits."""
    unset_bits = [
        1 << bit if bit < 63 else -(1 << 63) for bit in range(64) if not mask >> bit & 1
    ]
    return f"array({', '.join(f'{mask + sum(unset_bits[band::num_bands])}L' for band in range(num_bands))})"
