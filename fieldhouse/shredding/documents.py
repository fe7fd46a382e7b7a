"""Parse each feed document once, extracting only the sections its consumers need."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from fieldhouse.functions.json import (
    Shape,
    default_if_absent,
    merge_shapes,
    parse_strict,
)
from fieldhouse.functions.sql import bind, quoted, struct_of
from fieldhouse.model.spec import Field, Table

# Lineage of an extracted row. `place` is the row's position within its source document.
DELIVERY_COLUMNS = ("file_name", "delivery_id", "fetched_at")
LINEAGE_COLUMNS = (*DELIVERY_COLUMNS, "place")
LOAD_ORDER_COLUMNS = ("file_name", "delivery_id", "place")


@dataclass(frozen=True, eq=False)
class Section:
    """A part of a document: the JSON `keys` to parse and the `columns` derived from them.

    Column expressions can reference the keys through the `parsed` struct and the raw text as
    `doc`. If `columns` is omitted, each top-level key becomes a column.
    """

    keys: Mapping[str, Shape]
    columns: Mapping[str, str] | None = None

    @property
    def outputs(self) -> Mapping[str, str]:
        """Output column names mapped to their SQL expressions."""
        return self.columns or {key: f"parsed.{quoted(key)}" for key in self.keys}


@dataclass(frozen=True)
class Shredder:
    """Defines how to extract a table's rows from a feed's readable documents.

    `offer(documents, season)` returns unvalidated rows with `LINEAGE_COLUMNS` and the table's
    columns. A shredder without sections receives the unparsed feed. `fan_out` is an
    order-of-magnitude estimate of rows stored per delivery, used to size the table's buckets.
    `references(documents)` returns the referenced foreign and bucket keys without extracting
    full rows.
    """

    table: Table
    feed: str
    sections: tuple[Section, ...]
    offer: Callable[[DataFrame, int], DataFrame]
    fan_out: int = 1
    references: Callable[[DataFrame], DataFrame] | None = None


def parse_documents(feed: DataFrame, *sections: Section) -> DataFrame:
    """Parse the feed, replacing `doc` with `readable`, `unreadable_doc` and the section columns.

    A document is readable if it is a single complete JSON object. All columns are computed in one
    generator, because Spark would otherwise duplicate the parsing in every downstream filter.
    """
    shape = reduce(merge_shapes, (section.keys for section in sections), {})
    columns = {
        "readable": "parsed IS NOT NULL",
        "unreadable_doc": "IF(parsed IS NULL, doc, NULL)",
    }
    for section in sections:
        columns |= section.outputs
    generator_expr = f"inline(array({bind('parsed', parse_strict('doc', shape), struct_of(columns))}))"
    return feed.selectExpr(
        *(name for name in feed.columns if name != "doc"), generator_expr
    )


def parse_readable_documents(feed: DataFrame, *sections: Section) -> DataFrame:
    """Run `parse_documents` and drop unreadable documents."""
    return parse_documents(feed, *sections).filter("readable")


def get_key_shape(field: Field) -> Shape:
    """Return the parse type for a field's JSON key, widened so invalid values can be reported."""
    return "variant" if field.default else _widen_type(field)


def get_key_shapes(table: Table, names: Iterable[str]) -> dict[str, Shape]:
    """Return `get_key_shape` for each JSON key, assuming key names match column names."""
    return {name: get_key_shape(table.field(name)) for name in names}


def build_key_exprs(table: Table, names: Iterable[str], inside: str) -> list[str]:
    """Build SQL to select `get_key_shapes` keys from struct `inside`, with defaults if missing."""
    exprs = []
    for field in map(table.field, names):
        expr = f"{inside}.{quoted(field.name)}"
        if field.default:
            expr = default_if_absent(expr, _widen_type(field), field.default)
        exprs.append(f"{expr} AS {quoted(field.name)}")
    return exprs


def _widen_type(field: Field) -> str:
    if field.type == "int" or field.type.startswith("decimal"):
        return "double"
    return "string" if field.type == "date" else field.type
