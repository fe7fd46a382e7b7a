"""Fixtures shared by all tests."""

from tests.support.fixtures import (
    data_dir,
    dataset,
    dataset_copy,
    plain,
    spark,
    warehouse,
)

__all__ = ["data_dir", "dataset", "dataset_copy", "plain", "spark", "warehouse"]
