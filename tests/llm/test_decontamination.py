"""Tests for Block-Max WAND retrieval (against brute force) and benchmark leak detection."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from fieldhouse.llm import queries
from fieldhouse.llm.bm25 import BlockMaxIndex, compute_term_scores
from fieldhouse.llm.decontamination import (
    MAX_INDEX_BYTES,
    LeakCriteria,
    LeakFinder,
    drop_contaminated,
    find_leaks,
    split_item,
    find_unchecked_items,
)
from tests.llm import support
from tests.support.compare import collect

# The benchmark items are synthetic test data.
ITEMS = [(n, support.prose(f"q{n}", 27), support.prose(f"a{n}", 6)) for n in range(600)]
ITEMS += [
    (600, "Which planet lies nearest to our own sun, and is the smallest?", "Mercury")
]
ITEMS += [
    (601, "太阳系中离太阳最近的行星是哪一颗", "水星"),
    (602, "Ba de", ""),
    (603, "", ""),
]
FINDER = LeakFinder(ITEMS, LeakCriteria())


def leaks_in(text):
    [leaks] = FINDER.leaks(
        pa.array([f"{support.prose('before')} {text} {support.prose('after')}"])
    )
    return {item_id: tuple(evidence) for item_id, _, *evidence in leaks}


@pytest.mark.parametrize("share", [0.1, 0.3, 1.0])
def test_retrieval_matches_brute_force_bm25(share):
    rng = random.Random(1)

    def sample_terms():
        return [int(rng.paretovariate(0.5)) % 400 for _ in range(rng.randrange(1, 40))]

    items = [sample_terms() for _ in range(77)]
    query_terms = [
        set(t) for t in [*items[:20], *(sample_terms() for _ in range(200)), [900]]
    ]
    doc_freq = Counter(t for item in items for t in set(item))
    avgdl = np.mean([*map(len, items)])

    def bm25(query, item):
        length_norm = 1.2 * (0.25 + 0.75 * len(item) / avgdl)
        return sum(
            math.log((len(items) + 1) / (doc_freq[term] + 0.5))
            * 2.2
            * tf
            / (tf + length_norm)
            for term, tf in Counter(item).items()
            if term in query
        )

    thresholds = [share * bm25(set(item), item) for item in items]
    scores = {
        (query, item): bm25(query_terms[query], items[item])
        for query in range(len(query_terms))
        for item in range(len(items))
    }
    expected = {
        pair: score for pair, score in scores.items() if score >= thresholds[pair[1]]
    }
    arrays = [np.array(item) for item in items]
    pairs = np.array(
        [(i, term) for i, query in enumerate(query_terms) for term in query]
    )
    actual = [
        *BlockMaxIndex(arrays, compute_term_scores(arrays), thresholds).search(*pairs.T)
    ]
    assert len(actual) == len(expected) >= 20
    assert {(query, item): score for query, item, score in actual} == pytest.approx(
        expected
    )


def test_detects_13_word_overlap_at_any_offset():
    words = " ".join(ITEMS[555][1:]).split()
    cases = [
        (offset, start) for offset in range(70) for start in range(len(words) - 12)
    ]
    texts = [
        " ".join(["filler"] * offset + words[start : start + 13])
        for offset, start in cases
    ]
    assert all(
        [leak[0] for leak in leaks] == [555] for leaks in FINDER.leaks(pa.array(texts))
    )


def test_detects_reformatted_edited_and_partial_leaks():
    _, question, answer = ITEMS[7]
    assert leaks_in(f"{question} {answer}") == {7: (1, 1, 33)}
    assert leaks_in(f"“{question.upper()}” — {answer}".replace(" ", ",\n")) == {
        7: (1, 1, 33)
    }
    assert leaks_in(question) == {7: (1, 0, 27)}
    edited = " ".join(
        "other" if i % 7 == 6 else word for i, word in enumerate(question.split())
    )
    assert leaks_in(edited) == {7: (24 / 27, 0, 6)}
    assert leaks_in(f"Q: {ITEMS[600][1]} The answer is Mercury.") == {600: (1, 1, 12)}
    assert leaks_in(f"请问{ITEMS[601][1]}？水星。") == {601: (1, 1, 18)}


def test_detects_short_item_with_any_single_word_replaced():
    words = [f"word{n}" for n in range(15)]
    finder = LeakFinder([(1, " ".join(words[:8]), " ".join(words[8:]))], LeakCriteria())
    texts = [
        " ".join([*words[:i], "other", *words[i + 1 :]]) for i in range(len(words))
    ]
    assert all(finder.leaks(pa.array(texts)))


def test_retrieves_question_missing_its_rarest_word_at_any_offset():
    # The items are synthetic test data.
    question = "a b c d rare e f g h i j"
    edited = question.replace("rare", "other")
    distractors = [(n, edited[::-1], "") for n in range(2, 30)]
    finder = LeakFinder([(1, question, "k l m n o"), *distractors], LeakCriteria())
    texts = pa.array(["filler " * offset + edited for offset in range(70)])
    assert all([leak[0] for leak in leaks] == [1] for leaks in finder.leaks(texts))


def test_ignores_incidental_word_and_phrase_overlap():
    words = ITEMS[7][1].split()
    assert leaks_in(" ".join(words[:8])) == leaks_in(" ".join(words[::-1])) == {}
    assert leaks_in(ITEMS[602][1]) == {}
    fragments = pa.array(
        [" ".join(words[:9]), " ".join(words[9:18]), " ".join(words[18:])]
    )
    assert FINDER.leaks(fragments) == [[], [], []]


@pytest.mark.parametrize(
    "criteria", [LeakCriteria(), LeakCriteria(5, 0.5, 4, shortest_item=2)]
)
def test_leaks_match_exhaustive_verification(criteria):
    class ExhaustiveLeakFinder(LeakFinder):
        def _retrieve(self, phrases, doc_indices, bounds):
            starts = (
                pos for start, end in pairwise(bounds) for pos in range(start, end, 32)
            )
            return product(starts, range(len(self._items)))

    def mutate(text):
        rate = rng.choice([0, 0.1, 0.2, 0.3])
        edits = [rng.choice(["", "other", "{} more more"]) for _ in text.split()]
        pairs = zip(edits, text.split(), strict=True)
        return " ".join(
            edit.format(word) if rng.random() < rate else word for edit, word in pairs
        )

    rng = random.Random(3)
    sizes = product([1, 3, 9, 14, 50], [0, 2, 11])
    items = [
        (n, support.prose(n, q), support.prose(-n - 1.0, a))
        for n, (q, a) in enumerate(sizes)
    ]
    quotes = [text for _, q, a in items for text in (q, a, f"{q} {a}", f"{a} {q}")] * 3
    texts = pa.array(
        f"{support.prose(f'x{n}', n % 45)} {mutate(t)}" for n, t in enumerate(quotes)
    )
    actual, expected = (
        [
            sorted((hit[0], *hit[2:]) for hit in hits)
            for hits in cls(items, criteria).leaks(texts)
        ]
        for cls in (LeakFinder, ExhaustiveLeakFinder)
    )
    assert actual == expected and 30 < sum(map(bool, actual)) < len(texts) - 10


def test_scores_are_independent_of_index_partitioning_and_short_items_are_reported(
    spark, caplog
):
    items = [(n, f"Which of the following is {ITEMS[n][1]}", "") for n in range(8)] + [
        ITEMS[602]
    ]
    benchmark = support.make_df(
        spark, items, "item_id bigint, question string, answer string"
    )
    documents = support.make_df(spark, [item[:2] for item in items])
    single_df, split_df = (
        find_leaks(documents, benchmark, index_bytes=n) for n in (10_000, 900)
    )
    assert sorted(single_df.collect()) == sorted(split_df.collect())
    assert "1 benchmark items are too short" in caplog.text
    assert find_unchecked_items(benchmark).collect() == [ITEMS[602]]
    assert LeakFinder(items, LeakCriteria(shortest_item=2)).leaks(
        pa.array(["So ba de."])
    ) != [[]]


def test_split_item_separates_question_and_answer():
    assert split_item("Look. Why? Because. So.") == ("Look. Why?", " Because. So.")
    assert split_item("One. Two.\nThree.") == ("One. Two.\n", "Three.")
    assert split_item("Only this. ") == ("Only this. ", "")


def test_sample_leaks_match_quoted_items(spark, corpus_dir):
    items = support.read_sample_table("benchmark").to_pylist()
    texts = support.read_sample_texts()
    rows = queries.benchmark_leaks(spark, corpus_dir).collect()
    assert len(rows) == len(texts) and any(row.contaminated for row in rows)
    for row in rows:
        quoted = [
            item["item_id"] for item in items if item["text"] in texts[row.doc_id]
        ]
        assert [
            leak.item_id for leak in row.leaks
        ] == quoted and row.contaminated == bool(quoted)


@pytest.mark.parametrize("index_bytes", [MAX_INDEX_BYTES, 900])
def test_handles_edge_case_rows_with_single_or_partitioned_index(spark, index_bytes):
    leaky = (12, f"{support.prose(1, 60_000)} {ITEMS[3][1]} {ITEMS[1][1]}")
    documents = support.make_df(
        spark, [*support.make_edge_case_rows(), leaky, leaky, (None, ITEMS[11][1])]
    )
    items = [*ITEMS[:10], ITEMS[1], (20, None, None), (None, ITEMS[11][1], None)]
    benchmark = support.make_df(
        spark, items, "item_id bigint, question string, answer string"
    )
    rows = collect(find_leaks(documents, benchmark, index_bytes=index_bytes))
    support.assert_extra_columns_intact(rows)
    flagged = [row for row in rows if row["leaks"]]
    actual = Counter(
        (r["doc_id"], *(leak["item_id"] for leak in r["leaks"])) for r in flagged
    )
    assert actual == {(12, 1, 3): 2, (None, None): 1}
    clean_df = drop_contaminated(documents.selectExpr("*", "'own' AS leaks"), benchmark)
    assert [row.leaks for row in clean_df.collect()] == ["own"] * len(
        support.make_edge_case_rows()
    )


def test_handles_empty_tables(spark):
    documents = support.make_df(spark, [(1, ITEMS[0][1])])
    benchmark = support.make_df(
        spark, [ITEMS[0][:2], (1, None)], "item_id bigint, text string"
    )
    assert drop_contaminated(documents, benchmark.limit(0)).count() == 1
    assert drop_contaminated(documents, benchmark.filter("text IS NULL")).count() == 1
    assert find_leaks(documents.limit(0), benchmark).collect() == []
