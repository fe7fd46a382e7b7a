"""Build small inputs for tests."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fieldhouse.operators.frames import create_literal_df
from fieldhouse.sources.feeds import FEED_SCHEMAS

BASE_TIME = datetime(2026, 6, 1)


def table_rows(spark, table, rows):
    """Create a DataFrame with the table's schema from dicts, filling missing columns with null."""
    values = [[row.get(name) for name in table.stored_columns] for row in rows]
    return create_literal_df(spark, values, table.ddl)


def make_delivery(delivery_id, doc, file_name="file.json", day=0):
    """Build a feed row. A dict `doc` is serialized to JSON; other values pass through unchanged."""
    return {
        "delivery_id": delivery_id,
        "fetched_at": BASE_TIME + timedelta(days=day),
        "feed_league_id": 1,
        "file_name": file_name,
        "doc": json.dumps(doc) if isinstance(doc, dict) else doc,
    }


def make_feeds(spark, **documents):
    """Create a DataFrame per feed with documents delivered in order. Omitted feeds are empty."""
    feeds = {}
    for name, ddl in FEED_SCHEMAS.items():
        rows = [
            make_delivery(delivery_id, doc)
            for delivery_id, doc in enumerate(documents.get(name, []))
        ]
        columns = [column.split()[0] for column in ddl.split(",")]
        feeds[name] = create_literal_df(
            spark, [[row[key] for key in columns] for row in rows], ddl
        )
    return feeds


def write_feed_file(base_dir, feed, deliveries):
    """Add one Parquet file to a feed's directory, simulating an upstream extractor."""
    feed_dir = Path(base_dir) / f"{feed}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(deliveries),
        feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet",
    )


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate a SQL expression over the `value` column, returning results in input order."""
    df = create_literal_df(
        spark, list(enumerate(values)), f"position int, value {data_type}"
    )
    results = (
        df.repartition(2).selectExpr("position", f"{expression} AS result").collect()
    )
    return [
        row.asDict(recursive=True)["result"]
        for row in sorted(results, key=lambda row: row[0])
    ]


def generate_table_df(spark, table, count, **columns):
    """Generate `count` rows of a table from SQL expressions over the row index `n`.

    `id` and `season_id` have defaults; other unspecified columns are null.
    """
    column_exprs = {"id": "n + 1", "season_id": "2026", **columns}
    select_exprs = (
        f"CAST({column_exprs.get(field.name, 'NULL')} AS {field.type}) AS `{field.name}`"
        for field in table.stored_fields
    )
    return spark.range(count).toDF("n").selectExpr(*select_exprs)
