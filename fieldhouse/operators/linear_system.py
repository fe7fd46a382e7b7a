"""Solve a sparse, symmetric, diagonally dominant linear system by conjugate gradients."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fieldhouse.operators.components import connected_components
from fieldhouse.operators.joins import lookup
from fieldhouse.session import materialize

MAX_TERMS_PER_TASK = 2_000_000


def solve_linear_system(
    terms_df: DataFrame, tolerance: float, max_terms_per_task: int = MAX_TERMS_PER_TASK
) -> DataFrame:
    """Solve for the `value` of each `unknown`, with every scaled residual within `tolerance`.

    `terms_df` has one row per non-zero entry: `equation` and `unknown` (bigint), `coefficient`,
    and on the diagonal the equation's `constant`. Residuals are scaled by the diagonal coefficient.
    Connected components are independent, so those with up to `max_terms_per_task` terms are
    bucketed and solved within single tasks. Larger components use the distributed solver.
    """
    terms_df = materialize(terms_df)
    # Include the diagonal so that an isolated equation is also assigned a component.
    edges_df = terms_df.filter("equation <= unknown").selectExpr(
        "equation AS a", "unknown AS b"
    )
    components_df = connected_components(edges_df).toDF("equation", "component")
    terms_df = materialize(lookup(terms_df, components_df, "equation"))
    large_components_df = materialize(
        terms_df.groupBy("component").count().filter(f"count > {max_terms_per_task}")
    )

    parallelism = terms_df.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(terms_df.count() // max_terms_per_task + 1, parallelism)
    local_terms_df = lookup(terms_df, large_components_df, "component", "left_anti")
    local_terms_df = local_terms_df.withColumn(
        "bundle", expr(f"pmod(xxhash64(component), {num_buckets})")
    )
    solution_df = _solve_per_group(local_terms_df, tolerance)
    if large_components_df.isEmpty():
        return solution_df
    distributed_terms_df = lookup(
        terms_df, large_components_df, "component", "left_semi"
    )
    return solution_df.union(_solve_distributed(distributed_terms_df, tolerance))


def _solve_per_group(terms_df: DataFrame, tolerance: float) -> DataFrame:
    def solve_bucket(bucket: pa.Table) -> pa.Table:
        ids, row_index = np.unique(bucket["equation"].to_numpy(), return_inverse=True)
        column_index = np.searchsorted(ids, bucket["unknown"].to_numpy())
        coefficient = bucket["coefficient"].to_numpy()
        diagonal = np.bincount(row_index, coefficient * (row_index == column_index))
        residual = np.bincount(row_index, bucket["constant"].fill_null(0).to_numpy())
        solution = np.zeros(len(ids))
        direction = residual / diagonal
        while np.abs(residual / diagonal).max() > tolerance:
            product = np.bincount(row_index, coefficient * direction[column_index])
            norm = residual @ (residual / diagonal)
            step = norm / (direction @ product)
            solution = solution + step * direction
            residual = residual - step * product
            direction = (
                residual / diagonal
                + residual @ (residual / diagonal) / norm * direction
            )
        return pa.table({"unknown": ids, "value": solution})

    return terms_df.groupBy("bundle").applyInArrow(
        solve_bucket, "unknown bigint, value double"
    )


def _solve_distributed(terms_df: DataFrame, tolerance: float) -> DataFrame:
    """Run conjugate gradients with one join per step, collecting only a few aggregates."""
    terms_df = materialize(terms_df)
    state_df = terms_df.filter("equation = unknown").selectExpr(
        "unknown",
        "coefficient AS diagonal",
        "0D AS value",
        "constant AS residual",
        "constant / coefficient AS direction",
    )
    while True:
        products_df = (
            lookup(terms_df, state_df.select("unknown", "direction"), "unknown")
            .groupBy("equation")
            .agg(expr("sum(coefficient * direction)"))
            .toDF("unknown", "product")
        )
        state_df = materialize(state_df.join(products_df, "unknown"))
        stats = state_df.selectExpr(
            "max(abs(residual / diagonal)) AS error",
            "sum(residual * residual / diagonal) AS norm",
            "sum(direction * product) AS curvature",
            "sum(residual * product / diagonal) AS mixed",
            "sum(product * product / diagonal) AS square",
        ).first()
        if stats.error <= tolerance:
            return state_df.select("unknown", "value")
        step = stats.norm / stats.curvature
        next_norm = max(
            stats.norm - 2 * step * stats.mixed + step**2 * stats.square, 0.0
        )
        residual_sql = f"(residual - {step!r}D * product)"
        state_df = state_df.selectExpr(
            "unknown",
            "diagonal",
            f"value + {step!r}D * direction AS value",
            f"{residual_sql} AS residual",
            f"{residual_sql} / diagonal + {next_norm / stats.norm!r}D * direction AS direction",
        )
