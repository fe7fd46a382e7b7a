"""Test SimHash fingerprints, the Gray-order index and connected components against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from fieldhouse.llm import queries
from fieldhouse.llm.gray_index import GrayIndex, gray_rank
from fieldhouse.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    with_fingerprint_components,
)
from fieldhouse.operators.frames import create_literal_df
from tests.llm import support
from tests.support.compare import collect, group_by
from tests.support.fixtures import get_sample_dir


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(codes, distance):
    """Map each code to its connected component, linking codes within the given Hamming distance."""
    unique_codes = np.array(sorted(set(codes)), np.uint64)
    components = {}
    for start in unique_codes.tolist():
        frontier = [] if start in components else [start]
        visited = set(frontier)
        while frontier:
            neighbours = unique_codes[
                np.bitwise_count(unique_codes ^ np.uint64(frontier.pop())) <= distance
            ]
            frontier += set(neighbours.tolist()) - visited
            visited.update(frontier)
        components |= dict.fromkeys(visited, frozenset(visited))
    return components


def make_clustered_codes(seed):
    """Generate isolated codes, a chain of two-bit flips, and a dense cluster of similar codes."""
    rng = random.Random(seed)
    codes = [0, 1, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    for _ in range(30):
        codes.append(codes[-1] ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 20)
    codes += [
        centre ^ sum(1 << bit for bit in rng.sample(variable_bits, 4))
        for _ in range(300)
    ]
    return sorted(set(codes))


def test_gray_rank_inverts_gray_code():
    ranks = np.array([*range(100), 2**63, 2**64 - 1], np.uint64)
    assert np.array_equal(gray_rank(ranks ^ ranks >> 1), ranks)


@pytest.mark.parametrize("size", [1, 2, 17, 700])
@pytest.mark.parametrize("distance", [0, 2, 5, 30])
def test_index_neighbours_match_brute_force(size, distance):
    index = GrayIndex(np.array(make_clustered_codes(size)[:size], np.uint64))
    within_distance = np.bitwise_count(index.codes[:, None] ^ index.codes) <= distance
    actual = index.earlier_neighbours(np.arange(len(index.codes)), distance)
    assert sorted(zip(*actual)) == sorted(
        zip(*np.nonzero(np.tril(within_distance, -1)))
    )


@pytest.mark.parametrize(("distance", "bucket_limit"), [(2, 25), (3, 1000)])
def test_components_are_exact_when_oversized_buckets_are_split(
    spark, distance, bucket_limit
):
    codes = make_clustered_codes(1)
    df = create_literal_df(
        spark, zip(np.array(codes, np.uint64).view(np.int64)), "fingerprint bigint"
    )
    components = group_by(
        collect(with_fingerprint_components(df, distance, bucket_limit)), "family"
    )
    actual = {
        frozenset(row["fingerprint"] % 2**64 for row in rows)
        for rows in components.values()
    }
    assert actual == set(reference_components(codes, distance).values())


def test_components_match_reference_on_sample_with_near_duplicates(spark):
    texts = support.read_sample_texts("sf0.1")
    corpus_dir = str(get_sample_dir("sf0.1"))
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    components = reference_components(fingerprints.values(), 2)
    min_doc_ids = {
        components[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    expected = [
        (doc_id, f"{code:016x}", min_doc_ids[components[code]])
        for doc_id, code in fingerprints.items()
    ]
    assert sorted(queries.near_duplicates(spark, corpus_dir).collect()) == sorted(
        expected
    )
    assert len(min_doc_ids) < len(set(fingerprints.values())) < len(fingerprints)


def test_assigns_component_to_every_edge_case_row(spark):
    rows = support.make_edge_case_rows()
    actual = find_near_duplicates(support.make_df(spark, rows)).collect()
    canonical_ids = {2: 1, 3: 1, 10: 9}
    assert Counter((row[0], row[1] % 2**64, row[2]) for row in actual) == Counter(
        (doc_id, reference_fingerprint(text), canonical_ids.get(doc_id, doc_id))
        for doc_id, text in rows
    )
    assert find_near_duplicates(support.make_df(spark, [])).collect() == []


def test_deduplication_keeps_one_row_per_component(spark):
    edited_text = support.prose("long", 60_000) + " and a few more words"
    rows = [*support.make_edge_case_rows(), (12, edited_text), (None, "ONE")]
    documents_df = support.make_df(spark, rows).selectExpr("*", "'own' AS fingerprint")
    deduped_rows = collect(drop_near_duplicates(documents_df))
    support.assert_extra_columns_intact(deduped_rows)
    assert (
        list(deduped_rows[0]) == documents_df.columns
        and deduped_rows[0]["fingerprint"] == "own"
    )
    expected = [1, 4, 5, 6, 7, 8, 9, 11, 11, None, -(2**63)]
    assert Counter(row["doc_id"] for row in deduped_rows) == Counter(expected)
