"""Tests for tokenization, splitting and best-fit packing against reference implementations."""

import random
import struct
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fieldhouse.llm import queries, tokens
from fieldhouse.llm.packing import (
    OpenSequences,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from fieldhouse.llm.settings import TOKENIZER_NAME
from tests.llm import support
from tests.support.compare import collect, group_by

FRAGMENTS = [*" \n\t.,!'#<|>JjSs9éΣİ漢̸̌ \u0085\x1c", "Word", "'ll", "<|endoftext|>"]


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_best_fit(lengths, capacity):
    """Return each piece's offset and the sequence count, using a linear best-fit search."""
    sizes, offsets = [], []
    for length in lengths:
        offsets.append(
            max((size for size in sizes if size + length <= capacity), default=0)
        )
        if offsets[-1]:
            sizes.remove(offsets[-1])
        sizes.append(offsets[-1] + length)
    return offsets, len(sizes)


def reference_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(support.get_tokenizer_path(TOKENIZER_NAME))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), pack_token_ids(
                piece_tokens
            )


def assert_no_gaps(rows, capacity):
    sequences = group_by(sorted(rows, key=lambda row: row["offset"]), "sequence_id")
    for pieces in sequences.values():
        *offsets, end = accumulate((piece["length"] for piece in pieces), initial=0)
        assert [piece["offset"] for piece in pieces] == offsets and end <= capacity
    return sequences


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_block_encoder_matches_tokenizer_with_small_cache(name, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 20)
    tokenizer_json = Path(support.get_tokenizer_path(name)).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(9))) for _ in range(5000)]
    expected = [
        pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert tokens.block_encoder(tokenizer_json)(pa.array(texts)) == expected
    assert tokens.block_encoder(tokenizer_json)(pa.array([""])) == [b""]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 16)), st.sampled_from([16, 17, 31]))
def test_placement_matches_reference_best_fit(lengths, capacity):
    sequences = OpenSequences(capacity)
    offsets = [sequences.place(length)[1] for length in lengths]
    assert (offsets, sequences.count) == reference_best_fit(lengths, capacity)


@pytest.mark.parametrize("length", [0, -1, 17])
def test_rejects_out_of_range_piece_length(length):
    with pytest.raises(ValueError, match="1 to 16 tokens"):
        OpenSequences(16).place(length)


def test_sample_packing_is_lossless_and_matches_best_fit_sequence_count(
    spark, corpus_dir
):
    rows = queries.packed_pieces(spark, corpus_dir).collect()
    expected = reference_pieces(support.read_sample_texts().items(), 4096)
    assert sorted(row[:5] for row in rows) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in expected
    )
    lengths = sorted((row.length for row in rows), reverse=True)
    assert len(assert_no_gaps(rows, 4096)) == reference_best_fit(lengths, 4096)[1]


def test_packing_matches_global_best_fit_regardless_of_partitioning(spark):
    rng = random.Random(2)
    lengths = [min(1 + int(rng.expovariate(1 / 50)), 256) for _ in range(3000)]
    pieces = support.make_df(
        spark, list(enumerate(lengths)), "doc_id bigint, length bigint"
    )
    pieces = pieces.selectExpr("*", "0 AS piece", "'stale' AS offset")
    rows = sorted(
        pack_pieces(pieces, 256).collect(), key=lambda row: (-row.length, row.doc_id)
    )
    support.assert_extra_columns_intact(rows)
    actual = [row.offset for row in rows], len(assert_no_gaps(rows, 256))
    assert actual == reference_best_fit(sorted(lengths, reverse=True), 256)
    assert sorted(rows) == sorted(pack_pieces(pieces.coalesce(1), 256).collect())


def test_packing_plan_stays_small_for_a_trillion_pieces():
    sequences = OpenSequences(4096)
    counts = {n: 10**11 // n for n in range(4096, 0, -1)}
    runs = [run for item in counts.items() for run in sequences.place_many(*item)]
    assert (
        sum(run.pieces for run in runs) == sum(counts.values()) and len(runs) < 50_000
    )


def test_assembled_sequences_preserve_edge_case_rows(spark):
    path = support.get_tokenizer_path(TOKENIZER_NAME)
    rows = support.make_edge_case_rows()
    packed_df = pack_pieces(
        tokenize_and_split(support.make_df(spark, rows), path, 1, 500), 500
    )
    pieces = packed_df.collect()
    assert Counter(row[:5] for row in pieces) == Counter(reference_pieces(rows, 500))
    pieces_by_sequence = assert_no_gaps(pieces, 500)
    for sequence in collect(assemble_sequences(packed_df)):
        expected = pieces_by_sequence.pop(sequence["sequence_id"])
        assert sequence["ids"] == b"".join(p.ids for p in expected)
        assert [span["doc_id"] for span in sequence["spans"]] == [
            p.doc_id for p in expected
        ]
    assert not pieces_by_sequence
    empty_df = pack_pieces(tokenize_and_split(support.make_df(spark, []), path, 1))
    assert empty_df.collect() == assemble_sequences(empty_df).collect() == []
