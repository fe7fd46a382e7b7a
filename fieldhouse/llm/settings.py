"""Production settings for the corpus jobs, and accessors for Spark session configuration."""

from __future__ import annotations

import logging
import os

from pyspark.sql import SparkSession

from fieldhouse.errors import ConfigurationError
from fieldhouse.llm.url_filter import ALLOW, BLOCK, SiteRule

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.fieldhouse.pseudonyms.secret"
TOKENIZER_SETTING = "spark.fieldhouse.tokenizer"

NUM_SHARDS = 24
QUALITY_THRESHOLD = 0.3
TOKENIZER_NAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)
# The source mix becomes more skewed as training progresses. The average weights are 5, 2 and 1.
MIX_KNOTS = (0.0, 0.25, 0.75, 1.0)
MIX_SCHEDULES = ((4.0, 4.0, 6.0, 6.0), (2.5, 2.5, 1.5, 1.5), (1.5, 1.5, 0.5, 0.5))

_INSECURE_DEFAULT_KEY = "a public key for trial runs"
_log = logging.getLogger(__name__)


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the key configured in `PSEUDONYM_KEY_SETTING`.

    If it is unset, log a warning and fall back to an insecure default suitable only for testing.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        _log.warning(
            "%s is not set, so anyone can reverse these pseudonyms",
            PSEUDONYM_KEY_SETTING,
        )
    return (key or _INSECURE_DEFAULT_KEY).encode()


def get_tokenizer_path(spark: SparkSession) -> str:
    """Return the path in `TOKENIZER_SETTING`, defaulting to `TOKENIZER_NAME` in `$TOKENIZER_DIR`."""
    if configured_path := spark.conf.get(TOKENIZER_SETTING, None):
        return configured_path
    if tokenizer_dir := os.environ.get("TOKENIZER_DIR"):
        return os.path.join(tokenizer_dir, TOKENIZER_NAME)
    raise ConfigurationError(
        f"Set {TOKENIZER_SETTING} or the environment variable TOKENIZER_DIR"
    )
