"""Readers for the raw feeds: Parquet tables with one delivered document per row."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

PLAYER_FEED = "player_feed"
LEAGUE_FEED = "league_feed"
ROSTER_FEED = "roster_feed"
SCHEDULE_FEED = "schedule_feed"
PRICING_FEED = "pricing_feed"
BIO_FEED = "bio_feed"
CROSSWALK_FEED = "crosswalk_feed"

_DELIVERY_SCHEMA = "delivery_id bigint, fetched_at timestamp_ntz"
_LEAGUE_FILE_SCHEMA = f"{_DELIVERY_SCHEMA}, feed_league_id bigint, file_name string"
FEED_SCHEMAS = {
    PLAYER_FEED: f"{_DELIVERY_SCHEMA}, file_name string, doc string",
    LEAGUE_FEED: f"{_LEAGUE_FILE_SCHEMA}, doc string",
    ROSTER_FEED: f"{_LEAGUE_FILE_SCHEMA}, doc string",
    SCHEDULE_FEED: f"{_LEAGUE_FILE_SCHEMA}, doc string",
    PRICING_FEED: f"{_LEAGUE_FILE_SCHEMA}, csv_text string",
    BIO_FEED: f"{_DELIVERY_SCHEMA}, doc string",
    CROSSWALK_FEED: f"{_DELIVERY_SCHEMA}, doc string",
}

Feeds = Mapping[str, DataFrame]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed with its declared schema, repartitioning if needed for parallel parsing."""
    return repartition_if_needed(
        spark.read.schema(FEED_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def stream_feed(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in a feed directory as a streaming DataFrame."""
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{data_dir}/{name}.parquet")


def repartition_if_needed(
    feed_df: DataFrame, partition_key: str = "delivery_id"
) -> DataFrame:
    """Repartition a feed by `partition_key` if it would leave at least half the cores idle.

    Documents compress so well that a few megabytes take seconds to parse. Larger feeds already
    have enough input splits and are not shuffled.
    """
    parallelism = feed_df.sparkSession.sparkContext.defaultParallelism
    if feed_df.rdd.getNumPartitions() * 2 > parallelism:
        return feed_df
    return feed_df.repartition(parallelism, partition_key)


class FeedFolder(Mapping[str, DataFrame]):
    """Mapping of feed names to DataFrames, loaded lazily from one directory."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._opened: dict[str, DataFrame] = {}

    def __iter__(self) -> Iterator[str]:
        return iter(FEED_SCHEMAS)

    def __len__(self) -> int:
        return len(FEED_SCHEMAS)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_feed(self._spark, self._data_dir, name)
        return self._opened[name]
