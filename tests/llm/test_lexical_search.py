"""Tests for sketch-based lexical search against a brute-force reference."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fieldhouse.llm import lexical_search, max_sketch, queries
from fieldhouse.llm.lexical_search import (
    Postings,
    TopKRanking,
    SketchIndex,
    build_index,
    search,
)
from tests.llm import support
from tests.support.compare import assert_same_rows, group_by

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    terms = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda match: match[0].lower(), term) for term in terms]


def reference_search(documents, items, top_k=10):
    term_freqs = [
        (doc_id, Counter(tokenize(text)))
        for doc_id, text in documents
        if tokenize(text)
    ]
    num_docs = len(term_freqs)
    total_length = sum(counts.total() for _, counts in term_freqs)
    df = Counter(term for _, counts in term_freqs for term in counts)
    idf = {
        t: math.floor(1000 * math.log((2 * num_docs + 2) / (2 * df[t] + 1))) for t in df
    }
    for item_id, rows in group_by(items, 0).items():
        query_terms = {term for _, text in rows for term in tokenize(text)}
        scored = []
        for doc_id, tf in term_freqs:
            norm = 10 + 90 * tf.total() * num_docs // total_length
            shared = query_terms & tf.keys()
            if score := sum(
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + 8 * norm)) for t in shared
            ):
                scored.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(scored)[:top_k], start=1):
            yield {"item_id": item_id, "rank": rank, "doc_id": doc_id, "score": -score}


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    documents = support.make_edge_case_rows() + [
        (100 + n, support.prose(n, 1 + n)) for n in range(200)
    ]
    documents += [(999 - n, support.prose("a third are copies")) for n in range(100)]
    documents += [(None, support.prose("twice"))]
    documents += [(12, "snake_case A1-b2 [x]`y`{z} ÉCOLE\x7fécole")]
    path = str(tmp_path_factory.mktemp("search") / "index")
    build_index(
        support.make_df(spark, documents).selectExpr("*", "0 AS terms", "1 AS df"), path
    )
    return documents, SketchIndex.load(spark, path)


@pytest.mark.parametrize(("results", "query_bytes"), [(10, 1 << 19), (3, 1500)])
def test_edge_case_ranking_matches_reference_at_any_batch_size(
    spark, awkward, results, query_bytes
):
    documents, index = awkward
    items = [(n, support.prose(f"item {n}", n)) for n in range(20)]
    items += [(20, None), (21, "?!"), (22, "unheard"), (23, "x" * 50_000)]
    items += [(24, "case b2 y École İ")]
    items += [(25, "One"), (25, "two"), (25, "two"), (None, support.prose("twice"))]
    items += [
        (26, support.prose("a third are copies")),
        (27, support.prose("long", 60_000)),
    ]
    result_df = search(
        index, support.make_df(spark, items, ITEMS_SCHEMA), results, query_bytes
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(result_df, reference_search(documents, items, results), width=4)


def test_upper_bounds_never_underestimate_and_have_few_false_positives():
    rng = np.random.default_rng(1)
    hashes = max_sketch.hash_terms(pa.array(support.VOCABULARY))
    impacts = rng.integers(1, max_sketch.MAX_IMPACT, (40, len(support.VOCABULARY)))
    impacts *= rng.random(impacts.shape) < np.geomspace(1e-4, 0.5, 40)[:, None]
    doc_indices, terms = np.nonzero(impacts)
    sizes = np.bincount(doc_indices, minlength=40)
    sketches = max_sketch.build_sketches(
        hashes[:, terms], impacts[doc_indices, terms], sizes
    )
    bounds = (
        max_sketch.estimate_upper_bounds(sketches, hashes).T.astype(np.int64)
        * max_sketch.IMPACT_UNIT
    )
    assert (bounds >= impacts).all() and (bounds[impacts == 0] > 0).mean() < 0.05


def test_upper_bounds_prune_most_candidates_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "_TABLE_CELLS", 50_000)
    documents = [(n, support.prose(n, 40)) for n in range(3000)]
    items = [(n, support.prose(n, 12)) for n in range(20)]
    index = build_index(support.make_df(spark, documents))
    postings = Postings.of(pa.array([text for _, text in items]))
    ranking = TopKRanking(
        postings, lexical_search._weights(index.frequencies, postings.vocabulary), 10
    )
    for batch in index.sketches.toArrow().to_batches():
        ranking.read(batch)
    assert ranking.rescored < 0.1 * len(documents) * len(items)
    top_hits = ranking.leaders.rename_columns({"query": "item_id"}).to_pylist()
    assert_same_rows(top_hits, reference_search(documents, items), width=3)


def test_returns_no_results_without_documents_terms_or_queries(spark, awkward):
    items = support.make_df(spark, [(1, "word")], ITEMS_SCHEMA)
    for documents in ([], [(1, None), (2, "...")]):
        assert (
            search(build_index(support.make_df(spark, documents)), items).collect()
            == []
        )
    for query_rows in ([], [(1, "...")]):
        assert (
            search(
                awkward[1], support.make_df(spark, query_rows, ITEMS_SCHEMA)
            ).collect()
            == []
        )


def test_sample_ranking_matches_reference_sql(spark, corpus_dir):
    tables = {
        name: support.read_sample_table(name) for name in ("documents", "benchmark")
    }
    expected = support.run_reference_sql("best_matches", **tables)
    assert_same_rows(queries.best_matches(spark, corpus_dir), expected, width=4)
