"""Test exports, uploads, the manifest and replicas with valid and corrupted data."""

import hashlib
import io
import json
from decimal import Decimal
from itertools import product

import pyarrow.parquet as pq
import pytest
from fieldhouse.model.tables import DATA_TABLES, MANIFEST, MANIFEST_FILES, TEAMS
from fieldhouse.plans import manifest
from fieldhouse.sources.feeds import read_table
from tests.support.compare import (
    assert_same_rows,
    collect,
    group_by,
    round_decimal,
    total,
)


def to_export_row(row):
    def convert(value):
        if isinstance(value, float | Decimal):
            return round_decimal(value)
        return json.dumps(value) if isinstance(value, list | dict) else value

    return {name: convert(value) for name, value in row.items()}


@pytest.fixture(scope="module")
def entries(plain):
    """Return the latest upload per key prefix and table, with its object's validation status."""
    content_by_key = {
        row["object_key"]: row["content"] for row in plain.file("bucket_objects")
    }
    latest_uploads = []
    for uploads in group_by(
        plain.file("upload_log"), "key_prefix", "table_name"
    ).values():
        entry = dict(
            max(uploads, key=lambda row: (row["uploaded_at"], row["upload_id"]))
        )
        entry["etag"] = (entry["etag"] or "").strip('"') or None
        entry["uploads"] = len(group_by(uploads, "upload_id"))
        entry["content"] = content = content_by_key.get(entry["object_key"])
        failures = {
            "unreadable": content is None,
            "size_mismatch": len(content or b"") != entry["size_bytes"],
            "bad_magic": (content or b"")[:4] != b"PAR1",
            "sha256_mismatch": hashlib.sha256(content or b"").hexdigest()
            != entry["sha256"],
        }
        latest_uploads.append(
            entry | {"status": next(filter(failures.get, failures), "ok")}
        )
    return latest_uploads


def test_overlapping_upload_log_batches_produce_same_manifest(
    spark, data_dir, entries, warehouse
):
    upload_log_df = read_table(spark, data_dir, "upload_log")
    for batch_filter in ("hash(upload_id) > -1e9", "hash(upload_id) < 1e9"):
        manifest_df = manifest.apply_upload_log(
            warehouse, upload_log_df.filter(batch_filter)
        )
    assert_same_rows(manifest_df, entries, width=12)
