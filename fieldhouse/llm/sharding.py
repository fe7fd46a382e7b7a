"""Partition rows into equal-sized shards, co-locating linked rows where possible.

Implements balanced label propagation (Ugander and Backstrom, WSDM 2013) using only DataFrame
operations. In each pass, every node proposes a move to the shard it has the most edge weight to,
and shard quotas determine which moves are accepted. Unlinked single rows skip propagation and
fill the remaining capacity at the end.
"""

from __future__ import annotations

import heapq
import logging
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    desc,
    desc_nulls_last,
    explode,
    expr,
    octet_length,
    split,
    struct,
    transform,
    xxhash64,
)

from fieldhouse.functions.sql import array_of, quoted
from fieldhouse.operators.joins import lookup
from fieldhouse.operators.sequence import with_group_row_number, with_running_totals
from fieldhouse.session import materialize_to_files

log = logging.getLogger(__name__)

# Stop once two consecutive passes reduce the cut by at most this fraction of total edge weight.
MIN_GAIN = 0.001
MIN_PASSAGE_BYTES = 80

# Moves are accepted in groups, keyed by source shard, target shard, gain magnitude and hash bucket.
_MOVE_GROUP_COLUMNS = ("shard", "target", "urgency", "draw")
_NUM_RANDOM_BUCKETS = 32
# A node is large if this many of its size would overflow a shard, so fewer than this fit per shard.
_LARGE_NODE_FACTOR = 16


class _LargeNodeAssignment(NamedTuple):
    """Shard assignments for large nodes.

    `home` is each node's shard. `capacity` is each shard's capacity for unsplit nodes, and `room`
    is how much of that capacity is still free.
    """

    home: list[int]
    capacity: list[int]
    room: list[int]


def passage_hashes(
    text_col: str = "text", min_bytes: int = MIN_PASSAGE_BYTES
) -> Column:
    """Return the distinct hashes of lines of at least `min_bytes`, used to link documents."""
    lines = F.filter(
        split(text_col, "\n"), lambda line: octet_length(line) >= min_bytes
    )
    return array_distinct(transform(lines, lambda line: xxhash64(line)))


def link_by_shared_keys(df: DataFrame, node_col: str, keys_col: str) -> DataFrame:
    """Build edges (`a`, `b`, `weight`) between nodes whose `keys_col` arrays share a key.

    Each node with a key is linked to that key's smallest node, so a key shared by n nodes yields
    O(n) edges rather than all pairs. The weight counts the (row, key) pairs behind an edge.
    """
    node_keys = df.select(col(node_col).alias("a"), explode(keys_col).alias("key"))
    hubs = (
        node_keys.groupBy("key")
        .agg(F.min("a").alias("b"), F.max("a").alias("last"))
        .filter("b < last")
    )
    edges = lookup(node_keys, hubs, "key").filter("a <> b")
    return edges.groupBy("a", "b").agg(F.count("*").alias("weight"))


def assign_shards(
    df: DataFrame,
    edges: DataFrame,
    num_shards: int,
    node_col: str = "doc_id",
    order_by: Sequence[str] = ("doc_id",),
    passes: int | None = None,
    min_gain: float = MIN_GAIN,
) -> DataFrame:
    """Add a zero-based `shard` and a zero-based `slot` that is contiguous within each shard.

    Shard row counts differ by at most one. Each edge needs two `node_col` values in `a` and `b`
    and a positive `weight`; other edges are ignored. Rows with the same node, such as duplicates,
    move as one group and get their slots in `order_by` order. A group is split only if its shard
    overflows, in which case the smallest groups are evicted first. Rows with a null node go to any
    shard with free capacity. The result is independent of input order and partitioning. Existing
    `shard` and `slot` columns are overwritten.

    Propagation stops when two consecutive passes reduce the cut by at most `min_gain` of the total
    edge weight, or after `passes` passes if set. The best placement is used and its cut is logged.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    node_rows = df.select(col(node_col).alias("node"), struct("*").alias("row"))
    directed_edges = materialize_to_files(
        edges.filter("a <> b AND weight > 0").selectExpr(
            "inline(array((a AS node, b AS neighbour), (b AS node, a AS neighbour)))",
            "weight",
        )
    )
    num_rows = node_rows.count()
    quotas = [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]
    placement, capacity = _build_initial_placement(node_rows, directed_edges, quotas)
    placement = _propagate_labels(placement, directed_edges, capacity, passes, min_gain)

    rank_order = [desc("size"), "node", *(col("row")[name] for name in order_by)]
    ranked = with_group_row_number(
        lookup(node_rows, placement, "node", "left"), ["shard"], rank_order, "rank"
    )
    passthrough_cols = [
        f"row.{quoted(name)}" for name in df.drop("shard", "slot").columns
    ]
    return _assign_slots(ranked, quotas).select(*passthrough_cols, "shard", "slot")


def _build_initial_placement(
    node_rows: DataFrame, directed_edges: DataFrame, quotas: list[int]
) -> tuple[DataFrame, list[int]]:
    """Return the initial placement (`node`, `size`, `shard`) and the capacity of each shard.

    Only nodes with an edge or multiple rows are placed. The few large nodes are assigned greedily
    by size. The rest are sorted by hash and split into ranges proportional to each shard's free
    capacity.
    """
    nodes = materialize_to_files(
        node_rows.selectExpr("node", "1 AS size")
        .union(directed_edges.selectExpr("node", "0"))
        .groupBy("node")
        .agg(expr("sum(size) AS size"), expr("count(*) AS mentions"))
        .filter("node IS NOT NULL AND size > 0 AND mentions > 1")
        .selectExpr(
            "node",
            "size",
            f"IF(size * {_LARGE_NODE_FACTOR} > {quotas[0]}, size, NULL) AS bulk",
        )
    )
    large_sizes, total_size = (
        nodes.agg(collect_list("bulk"), F.sum("size")).fillna(0).first()
    )
    assignment = _assign_large_nodes(sorted(large_sizes, reverse=True), quotas)
    large_total = sum(large_sizes)
    *free_offsets, total_free = accumulate(assignment.room, initial=0)
    starts = [
        large_total + (total_size - large_total) * offset // max(total_free, 1)
        for offset in free_offsets
    ]

    sort_order = [desc_nulls_last("bulk"), xxhash64("node"), "node"]
    ordered_nodes = with_running_totals(
        nodes, [], sort_order, {"place": "1", "through": "size"}
    )
    large_shard_sql = f"{array_of(map(str, [0, *assignment.home]))}[int(place)]"
    shard_sql = f"IF(bulk IS NULL, {_range_index_sql('through - size', starts)}, {large_shard_sql}) AS shard"
    return (
        materialize_to_files(ordered_nodes.selectExpr("node", "size", shard_sql)),
        assignment.capacity,
    )


def _assign_large_nodes(sizes: list[int], quotas: list[int]) -> _LargeNodeAssignment:
    """Greedily assign each node to the shard with the most free capacity.

    `sizes` must be in descending order. Nodes too large for any shard are laid out contiguously
    first, reserving capacity for their overflow.
    """
    shard_ends = list(accumulate(quotas))
    *oversized_starts, reserved = accumulate(
        (size for size in sizes if size > quotas[0]), initial=0
    )
    node_shards = [bisect_right(shard_ends, start) for start in oversized_starts]
    capacity = [
        min(max(end - reserved, 0), quota)
        for end, quota in zip(shard_ends, quotas, strict=True)
    ]
    excess_heap = sorted((-free, shard) for shard, free in enumerate(capacity))
    for size in sizes[len(node_shards) :]:
        excess, shard = excess_heap[0]
        heapq.heapreplace(excess_heap, (excess + size, shard))
        node_shards.append(shard)
    free_by_shard = {shard: max(-excess, 0) for excess, shard in excess_heap}
    return _LargeNodeAssignment(
        node_shards, capacity, [free_by_shard[shard] for shard in range(len(quotas))]
    )


def _propagate_labels(
    placement: DataFrame,
    directed_edges: DataFrame,
    capacity: list[int],
    passes: int | None,
    min_gain: float,
) -> DataFrame:
    """Run label propagation and return the placement with the most intra-shard edge weight."""
    total_weight = directed_edges.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return placement
    best_placement, best_weights = placement, []
    for iteration in count():
        proposals = materialize_to_files(
            _propose_moves(placement, directed_edges, iteration)
        )
        internal_weight, num_moves = proposals.selectExpr(
            "sum(pull)", "count_if(shard <> target)"
        ).first()
        best_weights.append(max([internal_weight or 0, *best_weights[-1:]]))
        if internal_weight == best_weights[-1]:
            best_placement = placement
        converged = iteration >= 2 and best_weights[-1] - best_weights[
            -3
        ] <= min_gain * float(total_weight)
        if converged or internal_weight == total_weight or iteration == passes:
            break
        if num_moves:
            placement = materialize_to_files(_apply_moves(proposals, capacity))
    log.info(
        "%d passes leave %.4f of the link weight cut",
        iteration,
        1 - best_weights[-1] / total_weight,
    )
    return best_placement


def _propose_moves(
    placement: DataFrame, directed_edges: DataFrame, iteration: int
) -> DataFrame:
    """Add each node's `target`: its current shard, unless it has more edge weight to another.

    Passes alternate between allowing moves toward lower-ID and higher-ID neighbours. Otherwise
    two neighbours could swap shards indefinitely.
    """
    direction_sql = "neighbour > node" if iteration % 2 else "neighbour < node"
    neighbours = lookup(
        directed_edges, placement.selectExpr("node AS neighbour", "shard"), "neighbour"
    )
    shard_weights = (
        neighbours.selectExpr(
            "node", "shard", "weight", f"{direction_sql} AS leads", "NULL AS size"
        )
        .union(placement.selectExpr("node", "shard", "0", "false", "size"))
        .groupBy("node", "shard")
        .agg(
            *map(
                expr,
                ["sum(weight) AS pull", "any(leads) AS leads", "max(size) AS size"],
            )
        )
    )
    # In `shard_weights`, `size` is non-null only on the row for the node's current shard.
    candidates = shard_weights.groupBy("node").agg(
        expr("max(IF(size IS NOT NULL, (pull, shard, size), NULL)) AS own"),
        expr(
            f"max(IF(leads, (pull, hash(node, shard, {iteration}) AS luck, shard), NULL)) AS best"
        ),
    )
    return candidates.filter("own IS NOT NULL").selectExpr(
        "node",
        "own.size",
        "own.shard",
        "own.pull",
        "IF(best.pull > own.pull, best.shard, own.shard) AS target",
        "coalesce(int(floor(log2((best.pull - own.pull) / own.size))), 0) AS urgency",
        f"pmod(hash(node, {iteration}), {_NUM_RANDOM_BUCKETS}) AS draw",
    )


def _apply_moves(proposals: DataFrame, capacity: list[int]) -> DataFrame:
    """Apply the highest-priority moves that the quotas allow and return the new placement.

    Each pair of shards first swaps as many rows as both propose to send each other, which needs no
    free capacity. Each shard then admits more rows up to its capacity. The window functions run
    over move groups, whose count depends on the number of shards rather than the data size, so a
    single partition is enough.
    """
    move_groups = (
        proposals.groupBy(*_MOVE_GROUP_COLUMNS)
        .agg(F.sum("size").alias("size"))
        .repartition(1)
    )
    pair_partition = "PARTITION BY least(shard, target), greatest(shard, target)"
    priority_frame = "ORDER BY urgency DESC, draw, shard ROWS UNBOUNDED PRECEDING"

    def reverse_flow_sql(value: str) -> str:
        to_higher, to_lower = (
            f"sum(IF(shard {op} target, {value}, 0)) OVER ({pair_partition})"
            for op in "<>"
        )
        return f"IF(shard < target, {to_lower}, {to_higher})"

    move_struct = "(target, IF(shard = target OR through <= matched, 0L, size) AS needs, 0L AS resident)"
    resident_struct = "(shard AS target, 0L AS needs, size AS resident)"
    # Move groups are indivisible, so a swap counts only the reverse groups that can be fully matched.
    capacity_requests = (
        move_groups.withColumn("offered", expr(reverse_flow_sql("size")))
        .withColumn(
            "through",
            expr(f"sum(size) OVER ({pair_partition}, shard {priority_frame})"),
        )
        .withColumn(
            "matched", expr(reverse_flow_sql("IF(through <= offered, size, 0)"))
        )
        .selectExpr(
            "shard",
            "urgency",
            "draw",
            f"inline(array({move_struct}, {resident_struct}))",
        )
    )
    admitted_sql = (
        f"sum(IF(needs <= room, needs, 0)) OVER (PARTITION BY target {priority_frame})"
    )
    free_capacity_sql = f"{_bigint_array_sql(capacity)}[target] - sum(resident) OVER (PARTITION BY target)"
    accepted_moves = (
        capacity_requests.withColumn("room", expr(free_capacity_sql))
        .withColumn("admitted", expr(admitted_sql))
        .filter("shard <> target AND (needs = 0 OR greatest(needs, admitted) <= room)")
        .selectExpr(*_MOVE_GROUP_COLUMNS, "target AS granted")
    )
    joined = lookup(proposals, accepted_moves, _MOVE_GROUP_COLUMNS, "left")
    return joined.selectExpr("node", "size", "coalesce(granted, shard) AS shard")


def _assign_slots(ranked: DataFrame, quotas: list[int]) -> DataFrame:
    """Convert each row's `rank` within its shard to a `slot`, reassigning overflow rows.

    Rows over their shard's quota, followed by rows with no shard, are matched in order to the
    free slots across all shards. There are exactly as many free slots as such rows.
    """
    row_counts = dict(ranked.groupBy("shard").count().collect())
    loads = [row_counts.get(shard, 0) for shard in range(len(quotas))]
    excess = [load - quota for load, quota in zip(loads, quotas, strict=True)]
    overflow_offsets = list(accumulate((max(n, 0) for n in excess), initial=0))
    free_offsets = list(accumulate((max(-n, 0) for n in excess), initial=0))

    def shard_value_sql(values: list[int]) -> str:
        return f"{_bigint_array_sql(values)}[coalesce(shard, {len(quotas)})]"

    target_shard_sql = _range_index_sql("turn", free_offsets[:-1])
    return (
        ranked.withColumn("beyond", expr(f"rank - 1 - {shard_value_sql([*quotas, 0])}"))
        .withColumn(
            "turn",
            expr(f"IF(beyond < 0, NULL, {shard_value_sql(overflow_offsets)} + beyond)"),
        )
        .withColumn("shard", expr(f"IF(turn IS NULL, shard, {target_shard_sql})"))
        .withColumn(
            "free_slot",
            expr(f"{shard_value_sql(loads)} + turn - {shard_value_sql(free_offsets)}"),
        )
        .withColumn("slot", expr("coalesce(free_slot, rank - 1)"))
    )


def _range_index_sql(position: str, starts: list[int], base_index: int = 0) -> str:
    """Build a SQL binary search for the index of the last sorted `starts` value <= `position`."""
    if len(starts) == 1:
        return str(base_index)
    middle = len(starts) // 2
    left_sql = _range_index_sql(position, starts[:middle], base_index)
    right_sql = _range_index_sql(position, starts[middle:], base_index + middle)
    return f"IF({position} < {starts[middle]}, {left_sql}, {right_sql})"


def _bigint_array_sql(values: list[int]) -> str:
    return array_of(f"{value}L" for value in values)
