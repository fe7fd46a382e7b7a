"""Encode texts as sequences of word ids, using a partitioned lexicon that no task loads in full.

A text's tokens are its words, with A to Z lowercased, followed by an end token. The lexicon is
keyed and partitioned by a 63-bit token hash. Each block of texts looks up only its distinct tokens.
Each partition assigns ids by descending frequency, and the ids are interleaved across partitions,
so frequent words get small ids without a global sort.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_intdigest

from fieldhouse.llm import packets
from fieldhouse.llm.elias_fano import (
    EliasFano,
    BitPackedArray,
    concat_with_header,
    unbundle,
)
from fieldhouse.llm.ngram_trie import map_file
from fieldhouse.llm.texts import EncodedWords, as_bytes, blocks, run_start_mask
from fieldhouse.sources.transfer import create_file

UNKNOWN, END = 0, 1
PSEUDO_COUNT = 0.1
# Larger blocks pre-aggregate more word and n-gram counts before the shuffle.
BLOCK_BYTES = 6 << 20

_END_HASH = 0
_LARGEST_HASH = np.iinfo(np.int64).max
_ENTRIES_PER_BATCH = 150_000
_REQUEST_DDL = packets.packet_ddl(["hashes", "counts"])
_RESPONSE_DDL = packets.packet_ddl(["ids", "counts"])
# One row per block, with varint-encoded `ids`. The lists hold each text's token count, known-token
# count and sum of log10(count + PSEUDO_COUNT). After a build, `new_words` sums to the lexicon size.
_ENCODED_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "digests": pa.list_(pa.binary()),
        "n_tokens": pa.list_(pa.int64()),
        "n_known": pa.list_(pa.int64()),
        "log_counts": pa.list_(pa.float64()),
        "new_words": pa.int64(),
        "ids": pa.binary(),
    }
)

Batches = Iterator[pa.RecordBatch]


def tokenize(texts: DataFrame) -> DataFrame:
    """Tokenize (`digest`, `text`) rows into one row per `block`, counting `tokens` and `distinct`.

    Materialize the result before using it, so that block boundaries and ids stay stable.
    """
    max_bytes = BLOCK_BYTES

    def tokenize_partition(batches: Batches) -> Batches:
        for batch in batches:
            yield from (
                _tokenize_block(batch[rows])
                for rows in blocks(batch["text"], max_bytes)
            )

    columns = (
        "digests array<binary>, n_tokens array<long>, tokens long, `distinct` long"
    )
    tokenized = texts.mapInArrow(
        tokenize_partition, f"{columns}, hashes binary, counts binary, codes binary"
    )
    return tokenized.withColumn("block", monotonically_increasing_id())


def partition_by_destination(requests: DataFrame) -> DataFrame:
    """Partition and sort packets by destination, splitting skewed destinations across tasks."""
    return requests.hint("rebalance", "destination").sortWithinPartitions("destination")


def iter_destination_batches(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (destination, packets) in small batches, from packets sorted by destination."""
    for batch in batches:
        destinations = batch["destination"].to_numpy()
        chunk_ids = np.cumsum(batch["size"].to_numpy()) // _ENTRIES_PER_BATCH
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(destinations, chunk_ids)), None]
        ):
            yield int(destinations[start]), batch[start:stop]


@dataclass(frozen=True)
class Lexicon:
    """Token hashes, ids and counts, stored as `parts` partition files in `folder`."""

    folder: str
    parts: int

    def build(self, tokenized: DataFrame) -> DataFrame:
        """Return the blocks encoded as token ids. Evaluating the result writes the lexicon."""
        partition_ids = tokenized.sparkSession.range(self.parts, numPartitions=1)
        empty_requests = partition_ids.selectExpr("id", "-1L", "0L", "X''", "X''")
        grouped = (
            self._questions(tokenized).union(empty_requests).groupBy("destination")
        )
        responses = grouped.applyInArrow(
            lambda group: self._build(group), f"{_RESPONSE_DDL}, new_words long"
        )
        return _numbered(tokenized, responses)

    def look_up(self, tokenized: DataFrame) -> DataFrame:
        """Return the blocks encoded as token ids, with `UNKNOWN` for out-of-vocabulary tokens."""
        responses = partition_by_destination(self._questions(tokenized)).mapInArrow(
            self._answer, _RESPONSE_DDL
        )
        return _numbered(tokenized, responses.selectExpr("*", "0L AS new_words"))

    def _file(self, partition_id: int) -> str:
        return f"{self.folder}/lexicon-{partition_id:06d}.words"

    def _questions(self, tokenized: DataFrame) -> DataFrame:
        def build_requests(batches: Batches) -> Batches:
            for row in (
                batch[i : i + 1] for batch in batches for i in range(len(batch))
            ):
                hashes = packets.unpack(row, "hashes", hashes=True)
                order = np.argsort(hashes)
                payload = {
                    "hashes": hashes.view(np.uint64),
                    "counts": packets.unpack(row, "counts"),
                }
                partition_ids = (hashes[order] >> 32) * self.parts >> 31
                columns = {name: column[order] for name, column in payload.items()}
                yield packets.pack(partition_ids, row["block"][0].as_py(), columns)

        return tokenized.select("block", "hashes", "counts").mapInArrow(
            build_requests, _REQUEST_DDL
        )

    def _build(self, requests: pa.Table) -> pa.Table:
        partition_id = requests["destination"][0].as_py()
        codes, hashes = pd.factorize(
            packets.unpack(requests, "hashes", hashes=True), sort=True
        )
        counts = np.bincount(codes, packets.unpack(requests, "counts")).astype(np.int64)
        ids = np.empty_like(counts)
        by_frequency = np.lexsort([-counts, hashes != _END_HASH])
        ids[by_frequency] = END + partition_id + self.parts * np.arange(len(ids))
        encoded_hashes = [EliasFano.encode(np.append(hashes, _LARGEST_HASH))]
        with create_file(self._file(partition_id)) as file:
            file.write(
                concat_with_header(
                    [*encoded_hashes, *map(BitPackedArray.encode, (ids, counts))]
                ).data
            )
        new_words = np.zeros(len(requests), np.int64)
        new_words[np.argmax(requests["size"])] = len(ids)
        responses = packets.build_replies(
            requests, {"ids": ids[codes], "counts": counts[codes]}
        )
        return pa.table(responses).append_column("new_words", [new_words])

    def _answer(self, batches: Batches) -> Batches:
        load_partition = lru_cache(maxsize=1)(
            lambda partition_id: unbundle(map_file(self._file(partition_id)))
        )
        for partition_id, requests in iter_destination_batches(batches):
            hashes, *packed_columns = load_partition(partition_id)
            requested_hashes = packets.unpack(requests, "hashes", hashes=True)
            positions, is_known = EliasFano(hashes).successors(
                requested_hashes, 0, _LARGEST_HASH
            )
            ids, counts = (
                BitPackedArray(packed)[positions * is_known] * is_known
                for packed in packed_columns
            )
            yield packets.build_replies(requests, {"ids": ids, "counts": counts})


def _tokenize_block(texts: pa.RecordBatch) -> pa.RecordBatch:
    words = EncodedWords.of(pc.ascii_lower(texts["text"].fill_null("")))
    hashes = (
        np.fromiter(map(xxh64_intdigest, as_bytes(words.vocabulary)), np.uint64) >> 1
    )
    hashes = np.insert(np.maximum(hashes, _END_HASH + 1), 0, _END_HASH)
    codes = np.zeros(len(words.codes) + len(texts), np.int32)
    codes[np.arange(len(words.codes)) + words.owners] = words.codes + 1
    row = {
        "digests": as_bytes(texts["digest"]),
        "n_tokens": np.bincount(words.owners, minlength=len(texts)) + 1,
        "tokens": len(codes),
        "distinct": len(hashes),
        "hashes": hashes.tobytes(),
        "counts": packets.encode_varints(np.bincount(codes))[0].tobytes(),
        "codes": packets.encode_varints(codes)[0].tobytes(),
    }
    return pa.RecordBatch.from_pylist([row])


def _numbered(tokenized: DataFrame, responses: DataFrame) -> DataFrame:
    def encode_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        if not block:
            return _ENCODED_BLOCK_SCHEMA.empty_table()
        hash_order = np.argsort(packets.unpack(block, "hashes", hashes=True))
        ids = np.empty_like(hash_order)
        counts = np.empty_like(hash_order)
        responses = responses.sort_by("sender")
        ids[hash_order], counts[hash_order] = (
            packets.unpack(responses, name) for name in ("ids", "counts")
        )
        codes, [row] = (
            packets.unpack(block, "codes"),
            block.select(range(3)).to_pylist(),
        )
        starts = np.cumsum(row["n_tokens"]) - row["n_tokens"]
        row |= {
            "n_known": packets.sum_runs((counts > 0)[codes], starts),
            "log_counts": np.add.reduceat(
                np.log10(counts + PSEUDO_COUNT)[codes], starts
            ),
            "new_words": pc.sum(responses["new_words"]).as_py(),
            "ids": packets.encode_varints(ids[codes])[0].tobytes(),
        }
        return pa.Table.from_pylist([row], _ENCODED_BLOCK_SCHEMA)

    grouped_blocks = tokenized.select(
        *_ENCODED_BLOCK_SCHEMA.names[:3], "hashes", "codes"
    ).groupBy("block")
    cogrouped = grouped_blocks.cogroup(responses.groupBy("destination"))
    return cogrouped.applyInArrow(
        encode_block, from_arrow_schema(_ENCODED_BLOCK_SCHEMA)
    )
