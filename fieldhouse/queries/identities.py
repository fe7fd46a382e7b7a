"""Player identity resolution across the two providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldhouse.identity import biographies, clusters, crosswalk
from fieldhouse.model.tables import PLAYERS
from fieldhouse.queries.inputs import create_scratch_warehouse, read_table_list
from fieldhouse.sources.feeds import BIO_FEED, CROSSWALK_FEED, PLAYER_FEED, read_feed


def canonicalize_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed, trimmed player records, and quarantine retired players and invalid records."""
    bio_df = read_feed(spark, data_dir, BIO_FEED)
    return biographies.store_canonical_players(
        bio_df, create_scratch_warehouse(spark, "biographies")
    )


def rejected_biographies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return biographies rejected as malformed, retired or invalid, with the rejection reason."""
    return biographies.rejected_biographies(read_feed(spark, data_dir, BIO_FEED))


def name_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each record's full name contains its first and last name."""
    return biographies.name_consistency(_load_canonical_players(spark, data_dir))


def player_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize canonical player records as JSON documents for downstream consumers."""
    return biographies.player_documents(_load_canonical_players(spark, data_dir))


def enrich_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich canonical player records with the secondary provider's ids and names."""
    crosswalk_df = read_feed(spark, data_dir, CROSSWALK_FEED)
    return crosswalk.enrich_players(
        _load_canonical_players(spark, data_dir), crosswalk_df
    )


def match_unlinked_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the matching player for each secondary-provider record that lacks the primary id."""
    [players_df] = read_table_list(spark, data_dir, PLAYERS)
    return crosswalk.match_unlinked(
        players_df, read_feed(spark, data_dir, CROSSWALK_FEED)
    )


def player_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of player ids connected by shared provider ids."""
    return clusters.identity_clusters(read_feed(spark, data_dir, PLAYER_FEED))


def _load_canonical_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return biographies.canonical_players(read_feed(spark, data_dir, BIO_FEED))
