"""Declarative column, key and table specs, which are the only metadata the operators need."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

SURROGATE_ID = "id"
SEASON_COLUMN = "season_id"
AUDIT_COLUMNS = ("created_at", "updated_at")


class OnDelete(Enum):
    """The action applied to a child row when its parent is deleted."""

    CASCADE = "cascade"
    SET_NULL = "set null"
    BLOCK = "block"


@dataclass(frozen=True)
class Field:
    """A column and the constraints that loaded values must satisfy.

    `type` is a Spark DDL type, `max_length` counts code points, and `default` is the SQL value
    used when the column is absent from the input.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    default: str | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values reference the `row_id` of a row in `parent`."""

    column: str
    parent: Table
    on_delete: OnDelete = OnDelete.CASCADE


@dataclass(frozen=True, eq=False, repr=False)
class Table:
    """A table's columns, unique keys, conflict policy and foreign keys.

    `also_unique` names a second unique column alongside a single-column `key`. On a key conflict
    the first row is kept, or the last if `last_wins` is set. `found_by` lists the lookup columns
    when the first key column alone is not enough; they must be functionally dependent on the key.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    also_unique: str | None = None
    last_wins: bool = False
    foreign_keys: tuple[ForeignKey, ...] = ()
    surrogate_id: bool = True
    audit_columns: tuple[str, ...] = AUDIT_COLUMNS
    found_by: tuple[str, ...] = ()

    def __repr__(self) -> str:
        return f"Table({self.name})"

    @property
    def columns(self) -> list[str]:
        """The names of the input columns."""
        return [field.name for field in self.fields]

    @property
    def stored_fields(self) -> list[Field]:
        """All fields in storage order: surrogate id, input columns, audit timestamps."""
        surrogate_fields = [Field(SURROGATE_ID, "bigint")] if self.surrogate_id else []
        audit_fields = [Field(name, "timestamp_ntz") for name in self.audit_columns]
        return [*surrogate_fields, *self.fields, *audit_fields]

    @property
    def stored_columns(self) -> list[str]:
        """The names of `stored_fields`."""
        return [field.name for field in self.stored_fields]

    @property
    def ddl(self) -> str:
        """The stored schema as Spark DDL."""
        return ", ".join(f"`{field.name}` {field.type}" for field in self.stored_fields)

    @property
    def row_id(self) -> str:
        """The primary key column, which foreign keys reference."""
        return SURROGATE_ID if self.surrogate_id else self.key[0]

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        """The natural key, and the second unique column if there is one."""
        return [self.key, (self.also_unique,)] if self.also_unique else [self.key]

    @property
    def bucket_keys(self) -> tuple[str, ...]:
        """The id columns that are hashed to determine a row's bucket directory."""
        return self.found_by or self.key[:1]

    @property
    def surrogate_links(self) -> list[ForeignKey]:
        """The foreign keys to a parent's surrogate id, which source documents cannot supply."""
        return [fk for fk in self.foreign_keys if fk.parent.surrogate_id]

    def field(self, name: str) -> Field:
        """Return the input field with the given name."""
        return self.fields[self.columns.index(name)]
