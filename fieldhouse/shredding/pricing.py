"""Extract auction prices from CSV files: one per league and scenario, each with its own header."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldhouse.functions.sql import bind, literals, quoted
from fieldhouse.functions.text import split_csv_line, lines
from fieldhouse.model.tables import POSITION_SUMMARY
from fieldhouse.model.vocabulary import SCENARIOS
from fieldhouse.shredding.documents import DELIVERY_COLUMNS, LINEAGE_COLUMNS, Shredder
from fieldhouse.sources.feeds import PRICING_FEED

_FILE_NAME_COLUMNS = ("league_id", "valuation_type")
_CSV_COLUMNS = [
    name for name in POSITION_SUMMARY.columns if name not in _FILE_NAME_COLUMNS
]


def _parse_csv_expr(csv_text: str) -> str:
    """Build SQL that splits each non-empty data line into cells in `_CSV_COLUMNS` order.

    Column positions are resolved from the header once per file. Empty and missing cells are null.
    """
    column_names_expr = f"array({literals(_CSV_COLUMNS)})"
    indexes_expr = bind(
        "header",
        split_csv_line("all_lines[0]"),
        f"transform({column_names_expr}, name -> int(array_position(header, name)) - 1)",
    )
    ordered_cells_expr = bind(
        "cells",
        split_csv_line("line"),
        "transform(indexes, index -> IF(get(cells, index) = '', NULL, get(cells, index)))",
    )
    data_lines_expr = "filter(all_lines, (line, number) -> number > 0 AND line <> '')"
    rows_expr = bind(
        "indexes",
        indexes_expr,
        f"transform({data_lines_expr}, line -> {ordered_cells_expr})",
    )
    return bind("all_lines", lines(csv_text), rows_expr)


def _extract_prices(files: DataFrame, _season: int) -> DataFrame:
    cell_exprs = (
        f"cells[{index}] AS {quoted(name)}" for index, name in enumerate(_CSV_COLUMNS)
    )
    return (
        files.selectExpr(
            *DELIVERY_COLUMNS,
            "feed_league_id AS league_id",
            "regexp_extract(file_name, '^([^/]*)/[^/]*$') AS valuation_type",
            f"posexplode({_parse_csv_expr('csv_text')}) AS (place, cells)",
        )
        .filter(f"valuation_type IN ({literals(SCENARIOS)})")
        .selectExpr(*LINEAGE_COLUMNS, *_FILE_NAME_COLUMNS, *cell_exprs)
    )


def _extract_league_ids(files: DataFrame) -> DataFrame:
    return files.selectExpr("feed_league_id AS league_id")


SHREDDERS = (
    Shredder(
        POSITION_SUMMARY,
        PRICING_FEED,
        (),
        _extract_prices,
        fan_out=10,
        references=_extract_league_ids,
    ),
)
