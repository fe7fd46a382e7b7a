"""Synthetic corpora, edge-case rows and assertion helpers for the corpus operator tests."""

import contextlib
import io
import itertools
import os
import random
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from fieldhouse.operators.frames import create_literal_df
from fieldhouse.queries.statements import build_statement
from tests.support.fixtures import get_sample_dir

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi zö".split()
VOCABULARY = [
    "".join(parts)
    for size in (1, 2, 3)
    for parts in itertools.product(SYLLABLES, repeat=size)
]
_CUMULATIVE_ZIPF = list(
    itertools.accumulate(1 / rank for rank in range(2, len(VOCABULARY) + 2))
)

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "_result _COUNTS _key _key0 _turn _group _place _digest _found _leaks _tally _range _length "
    "node row size rank count family digest mask"
).split() + ["a.b", "back`tick"]


def prose(seed, num_words=120):
    """Generate synthetic sentences with Zipf-distributed word frequencies."""
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, cum_weights=_CUMULATIVE_ZIPF, k=num_words)
    sentences = (
        " ".join(chunk).capitalize() + "." for chunk in itertools.batched(words, 9)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def make_edge_case_rows():
    """Return (doc_id, text) rows with nulls, empty and very long texts, duplicate rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, "Two WORDS"),
        (6, prose("long", 60_000)),
        (7, "x" * 50_000),
        (8, "ÉCOLE İ 漢字 😀 J̌ \x00 \x1c  <|endoftext|>. It's " + prose("odd", 30)),
        (9, prose("twice")),
        (9, prose("twice")),
        (10, prose("twice")),
        (11, prose("one id")),
        (11, prose("two texts")),
        (None, prose("no id")),
        (-(2**63), prose("lowest id")),
    ]


def make_df(spark, rows, ddl="doc_id bigint, text string"):
    """Create a multi-partition DataFrame from `rows`, with all `CONFLICTING_COLUMNS` added."""
    extra_ddl = ", ".join(
        f"`{name.replace('`', '``')}` string" for name in CONFLICTING_COLUMNS
    )
    padded_rows = [(*row, *CONFLICTING_COLUMNS) for row in rows]
    return create_literal_df(spark, padded_rows, f"{ddl}, {extra_ddl}").repartition(3)


def assert_extra_columns_intact(rows):
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def read_sample_table(name, scale=None):
    return pq.read_table(get_sample_dir(scale) / f"{name}.parquet")


def read_sample_texts(scale=None):
    return {
        row["doc_id"]: row["text"]
        for row in read_sample_table("documents", scale).to_pylist()
    }


def is_held_out(doc_id, num_buckets):
    return zlib.crc32(str(doc_id).encode()) % num_buckets == 0


def run_reference_sql(name, **tables):
    with duckdb.connect() as connection:
        for table_name, table in tables.items():
            connection.register(table_name, table)
        return connection.sql(build_statement(name)).to_arrow_table().to_pylist()


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
