"""Balanced label propagation: exact balance, whole groups and few cut links."""

import logging
import random
import zlib
from collections import Counter

import pytest

from fieldhouse.llm import queries, sharding
from fieldhouse.llm.sharding import assign_shards, link_by_shared_keys, passage_hashes
from fieldhouse.operators.frames import create_literal_df
from tests.llm import support
from tests.support.compare import collect, group_by

LINKS_SCHEMA = "a bigint, b bigint, weight bigint"


def assert_balanced_shards(rows, shards):
    members = group_by(rows, "shard")
    assert set(members) <= set(range(shards))
    sizes = [len(members[shard]) for shard in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    assert all(
        sorted(row["slot"] for row in own) == [*range(len(own))]
        for own in members.values()
    )


def test_the_sample_is_even_and_keeps_equal_texts_together(spark, corpus_dir):
    texts = support.read_sample_texts()
    rows = collect(queries.document_shards(spark, corpus_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    assert_balanced_shards(rows, 24)
    for row in rows:
        encoded = texts[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(encoded) + 8,
            zlib.crc32(encoded),
        )
        assert (row["law"], row["grown_shard"]) == ("rows", None)
    homes = {(texts[row["doc_id"]], row["shard"]) for row in rows}
    assert len(homes) == len(set(texts.values())) < len(texts)


def test_propagation_cuts_far_fewer_links_than_chance_even_without_spare_room(
    spark, caplog
):
    dice = random.Random(1)
    pairs = [
        (node, node // 10 * 10 + dice.randrange(10), 1) for node in [*range(1200)] * 4
    ]
    rows = spark.range(1200).toDF("doc_id")

    def cut_share(passes):
        placed = collect(
            assign_shards(
                rows, create_literal_df(spark, pairs, LINKS_SCHEMA), 4, passes=passes
            )
        )
        assert_balanced_shards(placed, 4)
        shard = {row["doc_id"]: row["shard"] for row in placed}
        return sum(shard[a] != shard[b] for a, b, _ in pairs) / len(pairs)

    assert cut_share(passes=0) > 0.6
    with caplog.at_level(logging.INFO, sharding.__name__):
        capped = cut_share(passes=5)
        settled = cut_share(passes=None)
    assert settled < capped < 0.2
    passes, left = caplog.records[-1].args
    assert passes > 5
    assert left == pytest.approx(
        settled * len(pairs) / sum(a != b for a, b, _ in pairs)
    )


@pytest.mark.parametrize("turn", [0, 1])
def test_a_pass_equals_one_worked_out_node_by_node(spark, turn):
    dice = random.Random(turn)
    size = {node: dice.choice([1, 1, 2, 5]) for node in range(150)}
    shard = {node: dice.randrange(3) for node in size}
    links = [(*dice.sample(range(150), 2), dice.randint(1, 9)) for _ in range(300)]
    arcs = [*links, *((b, a, weight) for a, b, weight in links)]
    nodes = [(node, size[node], shard[node]) for node in size]
    wished = sharding._propose_moves(
        create_literal_df(spark, nodes, "node bigint, size bigint, shard int"),
        create_literal_df(spark, arcs, "node bigint, neighbour bigint, weight bigint"),
        turn,
    )
    wishes = wished.collect()
    assert sorted(wish.node for wish in wishes) == sorted(size)
    for wish in wishes:
        pull, leading = Counter(), set()
        for node, neighbour, weight in arcs:
            if node == wish.node:
                pull[shard[neighbour]] += weight
                if (neighbour > node) == turn:
                    leading.add(shard[neighbour])
        hardest = max(pull[option] for option in {wish.shard, *leading})
        assert (wish.shard, wish.pull) == (shard[wish.node], pull[wish.shard])
        assert pull[wish.target] == hardest
        assert wish.target in (leading if hardest > wish.pull else {wish.shard})

    room = [0, 4, 15]
    capacity = [
        room[own] + sum(size[n] for n in size if shard[n] == own) for own in range(3)
    ]
    moved = {
        row.node: row.shard for row in sharding._apply_moves(wished, capacity).collect()
    }
    assert (
        shard
        != moved
        == reference_grant_moves(wishes, room)
        != {w.node: w.target for w in wishes}
    )


def reference_grant_moves(wishes, room):
    """Each node's shard after the exchanges between pairs of shards and the admissions."""
    lots = Counter()
    for wish in sorted(wishes, key=lambda wish: (-wish.urgency, wish.draw, wish.shard)):
        if wish.target != wish.shard:
            lots[wish.shard, wish.target, wish.urgency, wish.draw] += wish.size

    def rows_of(chosen):
        return sum(lots[lot] for lot in chosen)

    def head(queue, rows):
        return [
            lot for place, lot in enumerate(queue, 1) if rows_of(queue[:place]) <= rows
        ]

    granted = set()
    for way in {lot[:2] for lot in lots}:
        there, back = (
            [lot for lot in lots if lot[:2] == ends] for ends in (way, way[::-1])
        )
        granted.update(head(there, rows_of(head(back, rows_of(there)))))
    for target, free in enumerate(room):
        waiting = [lot for lot in lots if lot[1] == target and lot not in granted]
        granted.update(head([lot for lot in waiting if lots[lot] <= free], free))
    return {
        w.node: (
            w.target if (w.shard, w.target, w.urgency, w.draw) in granted else w.shard
        )
        for w in wishes
    }


@pytest.mark.parametrize(
    "shards, sizes",
    [
        (24, [60] * 24 + [30] * 24 + [1] * 240),
        (4, [90] + [30] * 9 + [1] * 40),
        (8, [250, 150, 70, 70, 70] + [5, 3, 2] * 15 + [1] * 40),
    ],
)
def test_groups_take_no_more_shards_than_they_need(spark, shards, sizes):
    contents = [content for content, size in enumerate(sizes) for _ in range(size)]
    rows = create_literal_df(
        spark, list(enumerate(contents)), "doc_id bigint, content bigint"
    )
    placed = assign_shards(
        rows, create_literal_df(spark, [], LINKS_SCHEMA), shards, "content"
    ).collect()
    assert_balanced_shards(placed, shards)
    homes = Counter(
        content for content, _ in {(row.content, row.shard) for row in placed}
    )
    assert homes == {content: -(-size // 100) for content, size in enumerate(sizes)}


def test_null_and_empty_texts_are_one_group_of_eight_bytes_each(spark, tmp_path):
    rows = [(0, None), (1, ""), (2, None), *((n, f"text {n}") for n in range(3, 96))]
    support.make_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    placed = queries.document_shards(spark, str(tmp_path)).collect()
    assert_balanced_shards(placed, 24)
    [(size, checksum, _)] = {
        (r.size, r.text_crc32, r.shard) for r in placed if r.doc_id < 3
    }
    assert (len(placed), size, checksum) == (96, 8, 0)


def test_a_huge_group_and_a_hub_fill_few_shards_whatever_the_layout(spark):
    rows = spark.range(900).selectExpr("id AS doc_id", "IF(id < 300, 0, id) AS content")
    links = create_literal_df(
        spark, [(300, spoke, 1) for spoke in range(301, 600)], LINKS_SCHEMA
    )
    placed = assign_shards(rows, links, 9, "content", passes=1).collect()
    assert_balanced_shards(placed, 9)
    assert len({row.shard for row in placed if row.content == 0}) == 3
    [hub] = [row.shard for row in placed if row.doc_id == 300]
    assert sum(row.shard == hub and 300 <= row.doc_id < 600 for row in placed) >= 95
    again = assign_shards(
        rows.repartition(5), links.repartition(2), 9, "content", passes=1
    )
    assert sorted(again.collect()) == sorted(placed)


def test_shared_keys_link_their_holders_to_the_lowest_only(spark):
    line = "a long line " * 9
    other = "another long line " * 9
    rows = [
        (1, line),
        (2, f"{line}\n{other}\nshort"),
        (3, f"short\n{other}\n{line}"),
        (4, None),
    ]
    keyed = support.make_df(spark, rows).withColumn("keys", passage_hashes())
    links = link_by_shared_keys(keyed, "doc_id", "keys").collect()
    assert sorted(links) == [(2, 1, 1), (3, 1, 1), (3, 2, 1)]


@pytest.mark.parametrize("shards", [4, 40])
def test_awkward_rows_and_links_each_get_one_slot(spark, shards):
    documents = support.make_df(spark, support.make_edge_case_rows()).selectExpr(
        "*", "'stale' AS Shard"
    )
    odd = [
        (1, 2, 1),
        (1, 2, 1),
        (3, 3, 1),
        (4, None, 1),
        (5, 999, 1),
        (6, 7, None),
        (7, 8, -1),
    ]
    placed = assign_shards(
        documents, support.make_df(spark, odd, LINKS_SCHEMA), shards, passes=1
    )
    rows = collect(placed)
    support.assert_extra_columns_intact(rows)
    assert_balanced_shards(rows, shards)
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        support.make_edge_case_rows()
    )
    assert not any(
        word in support.get_query_plan(placed)
        for word in ("Python", "Arrow", "Cartesian")
    )


def test_an_empty_table_has_no_slots(spark):
    placed = assign_shards(
        support.make_df(spark, []), create_literal_df(spark, [], LINKS_SCHEMA), 24
    )
    assert placed.collect() == [] and placed.columns[-2:] == ["shard", "slot"]
