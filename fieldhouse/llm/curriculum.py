"""Mix sources using weights that vary over the course of training, with DataFrame operations only.

A schedule is a piecewise linear function defined by a source's weight at each knot. Its integral up
to a point in training is the source's cumulative demand. The budget is allocated among the sources
in proportion to their total demand. Each source's shuffled documents are then drawn, epoch by
epoch, until its target is met, and a document's position is the point at which cumulative demand
reaches the document's midpoint. Sorting by position interleaves the sources in the scheduled
proportions throughout training.

No source is grouped into a single task, and no per-source data is collected to the driver. Running
totals are computed over range partitions, so this scales to both very large sources and millions of
sources.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_count,
    split,
    when,
    xxhash64,
)

from fieldhouse.functions.sql import array_of, row_of
from fieldhouse.operators.joins import lookup
from fieldhouse.operators.sequence import with_global_row_number, with_running_totals
from fieldhouse.session import materialize_to_files, written_for_a_while

MAX_EPOCHS = 3
SHARD_WORDS = 20_000_000
ADDED_COLUMNS = tuple(
    "source_size target draw epoch words position step words_before".split()
)

# Sum weights as decimals, because a sum of doubles would depend on task order.
_DECIMAL_TYPE = "decimal(27,15)"
# Null-safe join key: wrapping the source in a struct makes null sources compare equal.
_SOURCE_KEY = "struct(source) AS origin"
_WORD_END_PATTERN = r"(?<![\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def count_words(text: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace in a text of any length; 0 for null."""
    word_count = regexp_count(col(text), lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(word_count, lit(0)).cast("bigint")


def assign_schedules(
    documents: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin as each `source`'s `weights`, in code point order, nulls last."""
    sources = documents.select("source").distinct()
    schedules_expr = array_of(map(_double_array_literal, schedules))
    return with_global_row_number(
        sources, [asc_nulls_last("source")], "number"
    ).selectExpr(
        "source", f"{schedules_expr}[int((number - 1) % {len(schedules)})] AS weights"
    )


def order_curriculum(
    documents: DataFrame,
    schedules: DataFrame,
    knots: Sequence[float],
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return the documents in training order, with one row for each time a document is sampled.

    `documents` must have `doc_id`, `source` and `size`, in words or tokens. `schedules` has one row
    per `source`, with its `weights` at the strictly increasing `knots`. The total budget is `budget`
    times the sum of all sizes. Each `target` is capped at `max_epochs` times its `source_size`; a
    capped source's shortfall is redistributed to the others by weight, and its own schedule is
    scaled down to fit.

    `draw` is the document's rank in its source's shuffled order, and `epoch` is the pass over that
    source. `words` is the number of leading words used, which is the full size except for the
    document that completes a source's target. `position` lies between the first and last knots,
    `step` is the zero-based index in the global order, and `words_before` is the number of
    preceding words. Ties in position are broken by source and draw.

    No document is dropped: unsampled documents appear once, at the end, with 0 words and a null
    epoch, position and step. This includes documents with a null or 0 size and sources without a
    schedule. A null source is treated like any other, and null or negative weights count as 0.
    Duplicate rows and rows with null ids are treated as separate documents. Other columns pass
    through the shuffles unless replaced by one of `ADDED_COLUMNS`. The result depends only on the
    rows and the `seed`, and empty input returns an empty DataFrame.
    """
    if len(knots) < 2 or any(later <= earlier for earlier, later in pairwise(knots)):
        raise ValueError("A schedule needs at least two knots, in rising order")
    passthrough_columns = [
        name for name in documents.columns if name.lower() not in ADDED_COLUMNS
    ]
    rows = documents.selectExpr(
        _SOURCE_KEY,
        "doc_id",
        "greatest(bigint(size), 0L) AS size",
        f"{row_of(passthrough_columns)} AS row",
    )
    shuffle_order = [xxhash64("doc_id", lit(seed)), "doc_id", "size"]
    shuffled = with_running_totals(
        rows, ["origin"], shuffle_order, {"draw": "1", "through": "size"}
    )
    sources = shuffled.groupBy("origin").agg(F.sum("size").alias("source_size"))
    targets = _with_targets(
        _with_cumulative_demand(sources, schedules, knots), budget, max_epochs
    )
    samples = _with_positions(
        _explode_epochs(lookup(shuffled, targets, "origin")), knots
    )

    training_order = [asc_nulls_last("position"), "origin", "draw", "epoch"]
    samples = samples.select("row", "origin", *ADDED_COLUMNS[:-2])
    return (
        with_running_totals(
            samples, [], training_order, {"steps": "1", "through": "words"}
        )
        .orderBy("steps")
        .withColumn("step", expr("IF(words > 0, steps - 1, NULL)"))
        .withColumn("words_before", expr("IF(words > 0, through - words, NULL)"))
        .select("row.*", *ADDED_COLUMNS)
    )


def write_curriculum(
    documents: DataFrame,
    schedules: DataFrame,
    knots: Sequence[float],
    output_dir: str,
    shard_words: int = SHARD_WORDS,
    **options: float,
) -> None:
    """Write the texts sampled by `order_curriculum` with these `options` to a new `output_dir`.

    Reading the Parquet partitions `shard=0`, `shard=1` and so on sequentially gives the training
    order. Each shard spans `shard_words` words and a `text` goes to the shard in which it starts, so
    a text longer than a shard leaves a gap in the shard numbers. The text that completes a source's
    target is truncated after its last sampled word. Each row also has `step`, `position`, `epoch`,
    `doc_id`, `source` and `words`.

    The order is computed from sizes alone; texts are shuffled only to join them to their steps and
    to partition them by shard. Duplicate rows and rows with null ids are treated as separate
    documents, null and empty texts are skipped, other columns are ignored, and empty input produces
    no shards.
    """
    if shard_words < 1:
        raise ValueError("A shard must hold at least one word")
    numbered = documents.select("doc_id", "source", "text").withColumns(
        {"size": count_words(), "number": monotonically_increasing_id()}
    )
    word_limit = col("words").cast("int")
    truncated_text = array_join(
        F.slice(split("text", _WORD_END_PATTERN), 1, word_limit), ""
    )
    with written_for_a_while(numbered) as texts:
        (
            order_curriculum(texts.drop("text"), schedules, knots, **options)
            .filter("words > 0")
            .join(texts.select("number", "text"), "number")
            .withColumn(
                "text",
                when(word_limit < col("size"), truncated_text).otherwise(col("text")),
            )
            .withColumn("shard", expr(f"words_before div {shard_words}"))
            .select(
                "shard",
                "step",
                "position",
                "epoch",
                "doc_id",
                "source",
                "words",
                "text",
            )
            .repartition("shard")
            .sortWithinPartitions("shard", "step")
            .write.parquet(output_dir, partitionBy="shard")
        )


def _with_cumulative_demand(
    sources: DataFrame, schedules: DataFrame, knots: Sequence[float]
) -> DataFrame:
    """Add the `weights` at each knot and `demand`, their integral up to each knot."""
    weights_expr = array_of(
        f"greatest(double(get(weights, {knot})), 0D)" for knot in range(len(knots))
    )
    spans_expr = _double_array_literal(
        [later - earlier for earlier, later in pairwise(knots)]
    )
    areas_expr = f"transform({spans_expr}, (span, knot) -> span * (weights[knot] + weights[knot + 1]) / 2)"
    accumulate_expr = "(sums, area) -> array_append(sums, element_at(sums, -1) + area)"
    return (
        lookup(sources, schedules.selectExpr(_SOURCE_KEY, "weights"), "origin", "left")
        .withColumn("weights", expr(weights_expr))
        .withColumn(
            "demand", expr(f"aggregate({areas_expr}, array(0D), {accumulate_expr})")
        )
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's `target`: its weight times a common scale factor, capped at its supply.

    This is water-filling: sources with the lowest supply per weight are exhausted first. Every
    split point in that order gives a scale factor within the budget, and the correct split gives
    the largest.
    """
    sources = materialize_to_files(
        sources.selectExpr(
            "*",
            f"CAST(element_at(demand, -1) AS {_DECIMAL_TYPE}) AS weight",
            f"IF(weight > 0, source_size * {max_epochs}, 0) AS supply",
        )
    )
    total_size, total_supply = sources.selectExpr(
        "sum(source_size)", "sum(supply)"
    ).first()
    supply_ratio_order = [expr("supply / double(weight)").desc(), "origin"]
    uncapped_totals = with_running_totals(
        sources.filter("weight > 0").select("origin", "weight", "supply"),
        [],
        supply_ratio_order,
        {"ample_weight": "weight", "ample_supply": "supply"},
    )
    remaining_budget_expr = f"{float(budget * (total_size or 0))!r}D - ({total_supply or 0}L - ample_supply)"
    scale = (
        uncapped_totals.selectExpr(
            f"max(({remaining_budget_expr}) / double(ample_weight))"
        ).first()[0]
        or 0.0
    )
    return sources.selectExpr(
        "*", f"least({scale!r}D * double(weight), double(supply)) AS target"
    )


def _explode_epochs(documents: DataFrame) -> DataFrame:
    """Return one row per document and sampled `epoch`, with its word offset in the source as `dealt`."""
    is_sampled_expr = "size > 0 AND quota > start"
    epochs_expr = f"IF({is_sampled_expr}, sequence(0, int((quota - start - 1) div source_size)), NULL)"
    return (
        documents.selectExpr(
            "*", "through - size AS start", "bigint(round(target)) AS quota"
        )
        .selectExpr("*", f"explode_outer({epochs_expr}) AS epoch")
        .selectExpr("*", "epoch * source_size + start AS dealt")
        .selectExpr("*", "IF(epoch IS NULL, 0L, least(size, quota - dealt)) AS words")
    )


def _with_positions(samples: DataFrame, knots: Sequence[float]) -> DataFrame:
    """Add `position` by inverting the piecewise quadratic demand at each sample's midpoint."""
    midpoint_expr = "try_divide(dealt + words / 2, quota) * element_at(demand, -1)"
    knots_expr = _double_array_literal(knots)
    slope_expr = (
        f"(get(weights, knot + 1) - opening) / (get({knots_expr}, knot + 1) - since)"
    )
    rate_expr = f"sqrt(greatest(opening * opening + 2 * {slope_expr} * beyond, 0))"
    return (
        samples.selectExpr("*", f"{midpoint_expr} AS due")
        .selectExpr(
            "*",
            "IF(words > 0, size(filter(demand, met -> met < due)) - 1, NULL) AS knot",
        )
        .selectExpr(
            "*", f"get({knots_expr}, knot) AS since", "get(weights, knot) AS opening"
        )
        .selectExpr("*", "due - get(demand, knot) AS beyond")
        .selectExpr("*", f"since + 2 * beyond / (opening + {rate_expr}) AS position")
    )


def _double_array_literal(values: Sequence[float]) -> str:
    return array_of(f"{float(value)!r}D" for value in values)
