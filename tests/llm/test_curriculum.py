"""Test the curriculum against iterative budget reallocation and numerically inverted demand."""

import re
from itertools import accumulate, cycle

import numpy as np
import pyarrow.parquet as pq
import pytest

from fieldhouse.llm import queries
from fieldhouse.llm.curriculum import (
    count_words,
    assign_schedules,
    order_curriculum,
    write_curriculum,
)
from fieldhouse.operators.frames import create_literal_df
from tests.llm import support
from tests.support.compare import collect, group_by, index_by

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
KNOTS = (0, 0.2, 0.5, 1)
SCHEDULES = ((1, 1, 4, 9), (3, 0, 0, 2), (2, 2, 2, 2))


def words_in(text):
    return len(re.findall("[^\x20\x09-\x0d]+", text or ""))


def assign_round_robin(sources, values):
    return dict(
        zip(sorted(sources, key=lambda name: (name is None, name)), cycle(values))
    )


def reference_targets(sizes, weights, budget, max_epochs=3):
    """Allocate the budget by weight, cap sources at `max_epochs` and redistribute the excess."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        remaining, total_weight = budget - sum(capped.values()), sum(
            map(weights.get, uncapped)
        )
        shares = {
            source: remaining * weights[source] / total_weight for source in uncapped
        }
        over_limit = [
            source for source in uncapped if shares[source] > max_epochs * sizes[source]
        ]
        if not over_limit:
            return capped | shares
        capped |= {source: max_epochs * sizes[source] for source in over_limit}
    return capped


def reference_demand(weights, grid):
    rates = np.interp(grid, KNOTS, weights)
    return np.append(0, np.cumsum((rates[1:] + rates[:-1]) / 2 * np.diff(grid)))


def corpus(spark):
    sources = ["hot"] * 4 + ["b", "B", "é", "😀", "～", "", None]
    rows = [
        (100 + n, support.prose(n, 5 + n % 40), sources[n % len(sources)])
        for n in range(600)
    ]
    rows += [(*row, "odd") for row in support.make_edge_case_rows()]
    rows += [(900, "just three words", "tiny"), (901, None, "silent")]
    docs_df = support.make_df(spark, rows, DOCUMENTS_SCHEMA).withColumn(
        "size", count_words()
    )
    return rows, docs_df.selectExpr(
        "*", "'stale' AS Position", "1 AS origin", "2 AS through"
    )


@pytest.mark.parametrize("budget", [0.3, 1.0, 9.0])
def test_order_matches_reference_curriculum(spark, budget):
    rows, docs_df = corpus(spark)
    schedules_df = assign_schedules(docs_df, SCHEDULES)
    ordered = collect(order_curriculum(docs_df, schedules_df, KNOTS, budget))
    assert all(
        row[name] == name
        for row in ordered
        for name in set(support.CONFLICTING_COLUMNS) - {"size"}
    )
    first_epoch = [
        (row["doc_id"], row["text"], row["source"])
        for row in ordered
        if not row["epoch"]
    ]
    assert sorted(first_epoch, key=repr) == sorted(rows, key=repr)

    sizes = {
        name: sum(words_in(row[1]) for row in group)
        for name, group in group_by(rows, 2).items()
    }
    grid = np.linspace(0, 1, 100_001)
    demands = assign_round_robin(
        sizes, [reference_demand(weights, grid) for weights in SCHEDULES]
    )
    weights = {source: demand[-1] for source, demand in demands.items()}
    targets = reference_targets(sizes, weights, budget * sum(sizes.values()))
    for source, group in group_by(ordered, "source").items():
        assert {row["source_size"] for row in group} == {sizes[source]}
        assert [row["target"] for row in group] == pytest.approx(
            [targets[source]] * len(group)
        )
        shuffled = sorted(
            (row["draw"], words_in(row["text"])) for row in group if not row["epoch"]
        )
        quota = int(group[0]["target"] + 0.5)
        allocated = 0
        expected = []
        for epoch, (draw, size) in [
            (epoch, entry) for epoch in range(3) for entry in shuffled
        ]:
            if words := min(size, quota - allocated):
                midpoint_demand = (allocated + words / 2) / quota * weights[source]
                position = grid[np.searchsorted(demands[source], midpoint_demand)]
                expected.append((epoch, draw, words, pytest.approx(position, abs=2e-5)))
                allocated += words
        selected = [row for row in group if row["words"]]
        assert [
            (r["epoch"], r["draw"], r["words"], r["position"]) for r in selected
        ] == expected
        assert allocated == quota

    selected = [row for row in ordered if row["words"]]
    assert ordered[: len(selected)] == sorted(selected, key=lambda row: row["position"])
    offsets = accumulate((row["words"] for row in selected[:-1]), initial=0)
    assert [(row["step"], row["words_before"]) for row in selected] == list(
        enumerate(offsets)
    )


def test_source_mix_follows_schedule_in_each_training_decile(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = session.range(6000).selectExpr(
        "id AS doc_id", "id % 3 AS source", "10 AS size"
    )
    schedule_rows = [(0, [1.0, 0.0]), (1, [None, 1.0])]
    schedules_df = create_literal_df(
        session, schedule_rows, "source bigint, weights array<double>"
    )
    ordered = order_curriculum(docs_df, schedules_df, [0, 1]).collect()
    assert (
        ordered
        == order_curriculum(docs_df.repartition(5), schedules_df, [0, 1]).collect()
    )
    assert [(row.source, row.words) for row in ordered[6000:]] == [(2, 0)] * 2000
    for decile in range(10):
        sources = [row.source for row in ordered[600 * decile : 600 * (decile + 1)]]
        assert np.mean(sources) == pytest.approx((decile + 0.5) / 10, abs=0.005)


def test_shards_contain_exactly_the_selected_words_in_training_order(spark, tmp_path):
    _, docs_df = corpus(spark)
    schedules_df = assign_schedules(docs_df, SCHEDULES)
    write_curriculum(
        docs_df, schedules_df, KNOTS, str(tmp_path / "mix"), 5000, budget=0.9, seed=7
    )
    shards = sorted(
        (int(file.parent.name[6:]), file) for file in tmp_path.glob("mix/*/*.parquet")
    )
    written = [
        (n, row)
        for n, file in shards
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    ordered_df = order_curriculum(
        docs_df, schedules_df, KNOTS, budget=0.9, seed=7
    ).filter("words > 0")
    expected_rows = collect(ordered_df)
    assert len(shards) == len(dict(shards)) > 5
    assert any(row["words"] < row["size"] for row in expected_rows)
    for (shard, row), expected in zip(written, expected_rows, strict=True):
        text = row.pop("text")
        assert row == {name: expected[name] for name in row}
        assert (shard, words_in(text)) == (
            expected["words_before"] // 5000,
            expected["words"],
        )
        assert expected["text"].startswith(text)
        assert text == expected["text"] or expected["words"] < expected["size"]


def test_truncates_at_word_boundary_and_writes_no_shards_for_empty_input(
    spark, tmp_path
):
    for name, rows in {
        "one": [(1, " \t😀\n\nb\xa0c😀  d e ", None)],
        "none": [],
    }.items():
        docs_df = support.make_df(spark, rows, DOCUMENTS_SCHEMA)
        schedules_df = assign_schedules(docs_df, SCHEDULES)
        write_curriculum(docs_df, schedules_df, KNOTS, str(tmp_path / name), budget=0.5)
    [file] = tmp_path.glob("*/*/*.parquet")
    assert pq.ParquetFile(file).read()["text"].to_pylist() == [" \t😀\n\nb\xa0c😀"]


def test_empty_input_returns_no_rows_and_non_increasing_knots_raise(spark):
    docs_df = support.make_df(spark, [], DOCUMENTS_SCHEMA).withColumn(
        "size", count_words()
    )
    schedules_df = assign_schedules(docs_df, SCHEDULES)
    assert order_curriculum(docs_df, schedules_df, KNOTS).collect() == []
    with pytest.raises(ValueError, match="rising"):
        order_curriculum(docs_df, schedules_df, [0, 0, 1, 1])


def test_every_source_meets_target_on_sample_corpus(spark, corpus_dir):
    docs_by_source = group_by(
        support.read_sample_table("documents").to_pylist(), "source"
    )
    sizes = {
        name: sum(words_in(row["text"]) for row in docs)
        for name, docs in docs_by_source.items()
    }
    targets = reference_targets(
        sizes, assign_round_robin(sizes, [5, 2, 1]), sum(sizes.values())
    )
    mix_by_id = index_by(collect(queries.source_mix(spark, corpus_dir)), "doc_id")
    assert len(mix_by_id) == sum(map(len, docs_by_source.values()))
    for source, docs in docs_by_source.items():
        for document, row in (
            (document, mix_by_id[document["doc_id"]]) for document in docs
        ):
            assert (row["size"], row["source_size"]) == (
                words_in(document["text"]),
                sizes[source],
            )
            assert row["target"] == pytest.approx(targets[source], rel=1e-12)
            assert 0 <= row["taken"] <= 3 * row["size"]
        assert (
            abs(
                sum(mix_by_id[row["doc_id"]]["taken"] for row in docs) - targets[source]
            )
            <= 0.5
        )
