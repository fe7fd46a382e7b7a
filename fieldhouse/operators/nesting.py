"""Build nested results from a declarative selection, following foreign keys in either direction."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from fieldhouse.functions.sql import quoted
from fieldhouse.model.spec import ForeignKey, Table
from fieldhouse.operators.joins import lookup
from fieldhouse.operators.sequence import with_group_row_number, top_n_per_group
from fieldhouse.session import materialize


@dataclass(frozen=True)
class Selection:
    """Specification for one level of a nested result.

    `columns`, `where` and `order_by` are SQL expressions over the table's columns. Entries of
    `order_by` that also appear in `descending` sort in descending order. Null is the lowest value,
    and the table's key breaks ties. In nested levels, `limit` applies per parent.

    `include` adds a field per related table: an array for a one-to-many relation, or a nullable
    struct for a many-to-one relation. `via` names the foreign key column if there are several.
    A `required` level drops parents that have no matching rows.

    Each of `aggregates` selects aggregate `columns`, such as `max(HR) AS best`, from a related
    table. This level can use them like its own columns; they are null if there are no related rows.

    `page_size` paginates an array: the parent row repeats once per `page`, starting at 1. Arrays
    of the same parent share page numbers, and shorter arrays are empty after their last page.
    """

    table: Table
    columns: Sequence[str]
    where: str | None = None
    order_by: Sequence[str] = ()
    descending: Sequence[str] = ()
    limit: int | None = None
    include: Mapping[str, Selection] = field(default_factory=dict)
    via: str | None = None
    required: bool = False
    aggregates: Sequence[Selection] = ()
    page_size: int | None = None

    @classmethod
    def from_dict(cls, spec: Mapping, tables: Mapping[str, Table]) -> Selection:
        """Build a selection from a mapping such as parsed JSON, resolving tables by name."""
        include = spec.get("include", {})
        aggregates = spec.get("aggregates", ())
        resolved = {
            "table": tables[spec["table"]],
            "include": {
                name: cls.from_dict(nested, tables) for name, nested in include.items()
            },
            "aggregates": [cls.from_dict(nested, tables) for nested in aggregates],
        }
        return cls(**{**spec, **resolved})

    def tables(self) -> list[Table]:
        """Return the distinct tables that the selection reads."""
        return list(dict.fromkeys(level.table for level in self._levels()))

    def _levels(self) -> Iterator[Selection]:
        yield self
        for nested in (*self.include.values(), *self.aggregates):
            yield from nested._levels()


class _Relation(NamedTuple):
    outer_column: str
    inner_column: str
    to_many: bool


def select_nested(tables: Mapping[str, DataFrame], selection: Selection) -> DataFrame:
    """Return the selected rows with their related rows as nested columns.

    Each related table is reduced to one row per parent before the join to avoid fan-out. An array
    is a single value and must fit in one task's memory, so set `page_size` or `limit` on any level
    where a parent can have millions of children.
    """
    df = _build_level(tables, selection, link_column=None, wanted=None)
    if selection.order_by:
        df = df.orderBy(*_sort_columns(selection))
    return df.select("_item.*")


def sorted_list_sql(
    item: str, keys: Sequence[str], descending: Sequence[str] = ()
) -> str:
    """Return a SQL aggregate expression that collects `item` into an array sorted by `keys`."""
    fields = ", ".join(
        [*(f"{key} AS key{i}" for i, key in enumerate(keys)), f"{item} AS item"]
    )
    entries = f"collect_list(struct({fields}))"
    if not descending:
        return f"sort_array({entries}).item"
    when_clauses = " ".join(
        f"WHEN struct(a.key{i}) < struct(b.key{i}) THEN {1 if key in descending else -1}"
        f" WHEN struct(a.key{i}) > struct(b.key{i}) THEN {-1 if key in descending else 1}"
        for i, key in enumerate(keys)
    )
    return f"array_sort({entries}, (a, b) -> CASE {when_clauses} ELSE 0 END).item"


def _build_level(
    tables: Mapping[str, DataFrame],
    selection: Selection,
    link_column: str | None,
    wanted: DataFrame | None,
) -> DataFrame:
    """Return one level's rows as `_item` structs, with sort keys and the parent join key `_link`.

    If given, `wanted` restricts the result to the `_link` values that the parent level needs.
    """
    relations = {
        name: _resolve_relation(selection.table, nested)
        for name, nested in selection.include.items()
    }
    df = _read_filtered_table(tables, selection)
    df = df.selectExpr(
        f"struct({', '.join(selection.columns)}) AS _item",
        f"{link_column or 'NULL'} AS _link",
        "CAST(array() AS array<int>) AS _pages",
        *(f"{expr} AS {name}" for name, expr in _sort_keys(selection).items()),
        *(
            f"{rel.outer_column} AS {quoted(f'_to_{name}')}"
            for name, rel in relations.items()
        ),
    )
    if link_column:
        df = df.filter("_link IS NOT NULL")
    if wanted is not None:
        df = lookup(df, wanted, "_link", "left_semi")

    for name, nested in selection.include.items():
        if nested.required and nested.page_size:
            keys_df = _build_level(
                tables, nested, relations[name].inner_column, None
            ).select("_link")
            df = lookup(
                df, keys_df.distinct().toDF(f"_to_{name}"), f"_to_{name}", "left_semi"
            )
        elif nested.required:
            df = _join_nested(tables, df, name, nested, relations[name], parents=None)
    if selection.limit is not None and link_column:
        df = top_n_per_group(
            df, ["_link"], _sort_columns(selection), selection.limit, "_place"
        )
    elif selection.limit is not None:
        df = df.orderBy(*_sort_columns(selection)).limit(selection.limit)

    paged = {
        name: nested for name, nested in selection.include.items() if nested.page_size
    }
    optional = {
        n: sel
        for n, sel in selection.include.items()
        if not (sel.required or sel.page_size)
    }
    parents = None
    if optional and (
        selection.where or selection.limit is not None or wanted is not None
    ):
        df = parents = materialize(df)
    for name, nested in optional.items():
        df = _join_nested(tables, df, name, nested, relations[name], parents)
    if paged:
        df = _join_paginated_lists(tables, df, paged, relations)
    fields = ", ".join(
        ["_item.*", *(["page"] if paged else []), *map(quoted, selection.include)]
    )
    return df.withColumn("_item", F.expr(f"struct({fields})"))


def _read_filtered_table(
    tables: Mapping[str, DataFrame], selection: Selection
) -> DataFrame:
    df = tables[selection.table.name]
    for nested in selection.aggregates:
        relation = _resolve_relation(selection.table, nested)
        join_key = col(relation.inner_column).alias(relation.outer_column)
        agg_df = (
            _read_filtered_table(tables, nested)
            .groupBy(join_key)
            .agg(*map(F.expr, nested.columns))
        )
        df = lookup(df, agg_df, relation.outer_column, "left")
    return df.filter(selection.where) if selection.where else df


def _join_nested(
    tables: Mapping[str, DataFrame],
    df: DataFrame,
    name: str,
    nested: Selection,
    relation: _Relation,
    parents: DataFrame | None,
) -> DataFrame:
    join_key = f"_to_{name}"
    keys_df = (
        None
        if parents is None
        else parents.selectExpr(f"{quoted(join_key)} AS _link").distinct()
    )
    related_df = _build_level(tables, nested, relation.inner_column, keys_df)
    how = "inner" if nested.required else "left"
    if not relation.to_many:
        related_df = related_df.select("_link", "_item", "_pages").toDF(
            join_key, name, "_inner_pages"
        )
        pages = F.expr("concat(_pages, coalesce(_inner_pages, array()))")
        return (
            lookup(df, related_df, join_key, how)
            .withColumn("_pages", pages)
            .drop("_inner_pages")
        )
    sort_keys = _sort_keys(nested)
    descending = [
        key_name for key_name, expr in sort_keys.items() if expr in nested.descending
    ]
    order_by = [*sort_keys, *_page_sort_keys(nested)]
    arrays_df = related_df.groupBy("_link").agg(
        F.expr(sorted_list_sql("_item", order_by, descending))
    )
    df = df.join(arrays_df.toDF(join_key, name), join_key, how)
    # Unlike `coalesce`, this keeps the array nullable, which Arrow requires inside a null struct.
    return df.withColumn(
        name, F.expr(f"IF({quoted(name)} IS NULL, array(), {quoted(name)})")
    )


def _join_paginated_lists(
    tables: Mapping[str, DataFrame],
    df: DataFrame,
    selections: Mapping[str, Selection],
    relations: Mapping[str, _Relation],
) -> DataFrame:
    """Join paginated arrays, collecting each page separately and distributing pages across tasks."""
    df = materialize(df)
    join_key = f"_to_{next(iter(selections))}"
    keys_df = df.selectExpr(f"{quoted(join_key)} AS _link").distinct()
    page_dfs = []
    for name, nested in selections.items():
        if not relations[name].to_many:
            raise ValueError(f"{name} is no list, and so has no pages")
        related_df = _build_level(tables, nested, relations[name].inner_column, keys_df)
        numbered_df = with_group_row_number(
            related_df, ["_link"], _sort_columns(nested), "_number"
        )
        page = F.expr(f"int((_number - 1) div {nested.page_size}) + 1")
        pages_df = numbered_df.groupBy("_link", page).agg(
            F.expr(sorted_list_sql("_item", ["_number"]))
        )
        page_dfs.append(pages_df.toDF(join_key, "page", name))
    all_pages_df = reduce(
        lambda left, right: left.join(right, [join_key, "page"], "full"), page_dfs
    )
    unmatched_df = lookup(
        df,
        all_pages_df.filter("page = 1").select(quoted(join_key)),
        join_key,
        "left_anti",
    )
    filled_arrays = {
        name: F.expr(f"nvl2({quoted(name)}, {quoted(name)}, array())")
        for name in selections
    }
    return (
        lookup(all_pages_df, df, join_key)
        .unionByName(
            unmatched_df.selectExpr("*", "1 AS page"), allowMissingColumns=True
        )
        .withColumns({**filled_arrays, "_pages": F.expr("array_append(_pages, page)")})
    )


def _resolve_relation(outer_table: Table, nested: Selection) -> _Relation:
    def find_foreign_keys(child: Table, parent: Table) -> list[ForeignKey]:
        return [
            fk
            for fk in child.foreign_keys
            if fk.parent is parent and nested.via in (None, fk.column)
        ]

    matches = [
        _Relation(outer_table.row_id, fk.column, True)
        for fk in find_foreign_keys(nested.table, outer_table)
    ]
    matches += [
        _Relation(fk.column, nested.table.row_id, False)
        for fk in find_foreign_keys(outer_table, nested.table)
    ]
    if len(matches) != 1:
        problem = "Several foreign keys link" if matches else "No foreign key links"
        raise ValueError(
            f"{problem} {outer_table.name} and {nested.table.name}; check `via`"
        )
    return matches[0]


def _sort_keys(selection: Selection) -> dict[str, str]:
    exprs = dict.fromkeys([*selection.order_by, *selection.table.key])
    return {f"_sort{index}": expr for index, expr in enumerate(exprs)}


def _sort_columns(selection: Selection) -> list[Column]:
    return [
        desc(name) if expr in selection.descending else asc(name)
        for name, expr in _sort_keys(selection).items()
    ] + [*map(asc, _page_sort_keys(selection))]


def _page_sort_keys(selection: Selection) -> list[str]:
    """Return `_pages` as a tiebreaker for repeated rows if any nested level is paginated."""
    levels = (
        level for nested in selection.include.values() for level in nested._levels()
    )
    return ["_pages"] if any(level.page_size for level in levels) else []
