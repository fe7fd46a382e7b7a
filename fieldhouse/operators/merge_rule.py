"""A serializable rule, stored with a table, for merging its changes into its current rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from fieldhouse.operators.conflicts import keep_first_per_key


@dataclass(frozen=True)
class MergeRule:
    """Reduces changes to one row per `key`, regardless of how they are ordered or batched.

    If `totals` (SQL aggregate expressions) is set, rows are aggregated and filtered by `having`.
    Otherwise the first row is kept, ordered by `latest` descending and then `earliest` ascending.
    """

    key: Sequence[str]
    latest: Sequence[str] = ()
    earliest: Sequence[str] = ()
    totals: Sequence[str] = ()
    having: str = "true"

    def __call__(self, rows: DataFrame) -> DataFrame:
        if self.totals:
            return (
                rows.groupBy(*self.key).agg(*map(expr, self.totals)).filter(self.having)
            )
        return keep_first_per_key(
            rows, self.key, [*map(desc, self.latest), *self.earliest]
        )
