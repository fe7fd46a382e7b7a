"""Distribution of scoring category values by result, across all leagues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fieldhouse.functions.numbers import is_finite
from fieldhouse.functions.sql import array_of

PERCENTILES = (10, 50, 90, 99)


def category_percentiles(
    categories: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Compute approximate percentiles of `value` per category and result.

    Each estimate is an observed value whose rank is off by at most `relative_error` times the
    group size. Only compact summaries are shuffled, not the raw values.
    """
    quantiles_sql = array_of(str(percent / 100) for percent in PERCENTILES)
    estimates_sql = (
        f"percentile_approx(value, {quantiles_sql}, {round(1 / relative_error)})"
    )
    return (
        categories.filter(f"{is_finite('value')} AND result IN ('WIN', 'LOSS', 'TIE')")
        .groupBy("category", "result")
        .agg(expr("count(*) AS value_count"), expr(f"{estimates_sql} AS estimates"))
        .selectExpr(
            "category",
            "result",
            "value_count",
            *(
                f"estimates[{index}] AS p{percent}"
                for index, percent in enumerate(PERCENTILES)
            ),
        )
    )
