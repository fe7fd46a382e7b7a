"""Score texts with an n-gram language model stored as a sharded Elias-Fano trie.

The model uses interpolated absolute discounting over a unigram model with additive smoothing:

    P(w | context) = max(c(context, w) - D, 0) / c(context) + backoff(context) * P(w | shorter)
    P(w) = (c(w) + 0.1) / (N + 0.1 * (V + 1))

The default discount D is below 1, so even singleton n-grams keep some probability mass, and none
are pruned from the trie.

The trie stores n-grams in reverse order. Each node holds the logarithm of P(w | context) / P(w),
with the backoffs that the next token may need already folded in (Heafield, Koehn and Lavie, EMNLP
2012), so a single traversal from the root scores a token. The model grows with the corpus and is
never broadcast: each token's n-gram is shuffled to its shard, which returns partial sums per text.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, md5, unhex

from fieldhouse.errors import ConfigurationError
from fieldhouse.llm import packets
from fieldhouse.llm.elias_fano import concat_with_header, unbundle
from fieldhouse.llm.lexicon import (
    PSEUDO_COUNT,
    Batches,
    Lexicon,
    partition_by_destination,
    tokenize,
    iter_destination_batches,
)
from fieldhouse.llm.ngram_trie import (
    QUANTIZATION_STEP,
    NgramTrie,
    encode_level,
    map_file,
)
from fieldhouse.llm.ngrams import (
    MAX_DISCOUNT,
    NgramLevel,
    NgramCounts,
    ShardPartitioner,
    NgramTotals,
    iter_block_ngrams,
    ngram_column_names,
)
from fieldhouse.llm.texts import unique_column_name
from fieldhouse.operators.frames import union_all
from fieldhouse.operators.joins import lookup
from fieldhouse.session import (
    new_scratch_path,
    distribute_package,
    short_lived_shuffles,
    materialize_to_files,
    written_for_a_while,
)
from fieldhouse.sources.folders import Folder
from fieldhouse.sources.transfer import create_file

ORDER = 3
DISCOUNT = 0.75
TOKENS_PER_SHARD = 1_000_000
NUM_WAVES = 2

_MIN_SHARDS, _MIN_LEXICON_PARTS = 24, 4
_SHARDS_PER_TASK = 4
_METADATA_FILE = "model.json"
_SUM_COLUMNS = ("n_tokens", "n_known", "base_score", "score")


@dataclass(frozen=True)
class LanguageModel(ShardPartitioner):
    """A fitted model whose lexicon and shards are stored in `folder`.

    `tokens` is the corpus size N and `distinct_tokens` is the vocabulary size V.
    """

    folder: str
    order: int
    lexicon_parts: int
    tokens: int
    distinct_tokens: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load a model that `fit_language_model` wrote to `folder`."""
        model_dir = Folder(spark, folder)
        return cls(
            **{
                **json.loads(model_dir.read_text(_METADATA_FILE)),
                "folder": model_dir.uri,
            }
        )

    @property
    def smoothed_tokens(self) -> float:
        """The denominator of P(w)."""
        return self.tokens + PSEUDO_COUNT * (self.distinct_tokens + 1)

    def shard_file(self, shard: int) -> str:
        """Return the URI of a shard's trie file."""
        return f"{self.folder}/shard-{shard:06d}.trie"


def fit_language_model(
    documents: DataFrame,
    folder: str | None = None,
    order: int = ORDER,
    discount: float = DISCOUNT,
    text_col: str = "text",
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> LanguageModel:
    """Fit a model on all tokens of all texts and write it to a new `folder` on shared storage.

    A null text is treated as empty and contributes only its end token. Long texts are not truncated
    and rows are not deduplicated. With empty input, every token maps to the unknown token and has
    probability 1. `tokens_per_shard` sets the size of a shard, which a single task builds in
    memory, and does not affect scores. Each step deletes the previous step's intermediate files to
    limit disk usage.
    """
    if order < 2 or not 0 < discount <= MAX_DISCOUNT:
        raise ValueError(
            f"The order must be at least 2, and the discount in (0, {MAX_DISCOUNT}]"
        )
    spark = documents.sparkSession
    distribute_package(spark)
    model_dir = Folder(spark, folder or new_scratch_path(spark, "language-model"))
    if model_dir.exists(_METADATA_FILE):
        raise ConfigurationError(f"{model_dir.uri} holds a model already")

    texts = documents.select(lit(b"").alias("digest"), col(text_col).alias("text"))
    counts_dir = Folder(spark, new_scratch_path(spark, "ngram-counts"))
    with short_lived_shuffles(
        spark
    ), ExitStack() as fit_stack, ExitStack() as count_stack:
        fit_stack.callback(counts_dir.discard, "")
        with written_for_a_while(tokenize(texts)) as blocks:
            num_tokens, num_lookups = (
                blocks.groupBy().sum("tokens", "distinct").fillna(0).first()
            )
            lexicon = Lexicon(
                model_dir.uri,
                max(math.ceil(num_lookups / tokens_per_shard), _MIN_LEXICON_PARTS),
            )
            encoded_blocks = count_stack.enter_context(
                written_for_a_while(lexicon.build(blocks))
            )
        vocab_size = encoded_blocks.groupBy().sum("new_words").first()[0] or 0
        num_shards = max(math.ceil(num_tokens / tokens_per_shard), _MIN_SHARDS)
        partitioner = ShardPartitioner.sampled(
            encoded_blocks, order, num_tokens, num_shards
        )
        metadata = model_dir.uri, order, lexicon.parts, num_tokens, vocab_size
        model = LanguageModel(
            num_shards, partitioner.busy_endings, partitioner.spreads, *metadata
        )
        counts = NgramCounts(counts_dir.uri, order, discount, partitioner)
        counts.count(encoded_blocks)
        count_stack.close()
        _write_shards(spark, counts, model)
    model_dir.create_text(_METADATA_FILE, json.dumps(asdict(model)))
    return model


def score_texts(
    documents: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    num_waves: int = NUM_WAVES,
) -> DataFrame:
    """Add each text's log10 probability as `score`, and its unigram-only value as `base_score`.

    `n_tokens` is the number of tokens, including the end token, and `n_known` the number seen in
    training. Perplexity is 10 ** (-score / n_tokens). A null text is scored as an empty one. Scores
    depend only on the text, so duplicates get the same score. Existing columns with these four
    names are overwritten. Other columns pass through and are shuffled once, so select only those
    you need. Texts are scored in `num_waves` sequential passes, so only one pass needs scratch
    disk space at a time.
    """
    distribute_package(documents.sparkSession)
    digest = unhex(md5(coalesce(text_col, lit(""))))
    texts = documents.select(digest.alias("digest"), col(text_col).alias("text"))
    with short_lived_shuffles(documents.sparkSession):
        wave_dfs = (
            texts.filter(f"pmod(xxhash64(text), {num_waves}) = {wave}")
            for wave in range(num_waves)
        )
        scores = union_all(_score_wave(wave_df, model) for wave_df in wave_dfs)
    join_key = unique_column_name(documents, "digest")
    scores = scores.dropDuplicates(["digest"]).withColumnRenamed("digest", join_key)
    return lookup(
        documents.withColumn(join_key, digest).drop(*_SUM_COLUMNS),
        scores,
        join_key,
        "left",
    ).drop(join_key)


def _write_shards(
    spark: SparkSession, counts: NgramCounts, model: LanguageModel
) -> None:
    def write_shard(responses: pa.Table) -> pa.Table:
        shard = responses["destination"][0].as_py()
        encoded = _encode_shard(
            counts.with_totals(shard, responses), counts.discount, model
        )
        with create_file(model.shard_file(shard)) as file:
            file.write(encoded.data)
        return responses.select(["destination"]).slice(0, 1)

    num_tasks = max(
        model.shards // _SHARDS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    shard_ids = spark.range(model.shards, numPartitions=num_tasks)
    with written_for_a_while(counts.exchange_totals(shard_ids)) as responses:
        all_shards_df = responses.union(
            shard_ids.coalesce(1).selectExpr("id", "-1L", "0L", "X''", "X''")
        )
        written_df = all_shards_df.groupBy("destination").applyInArrow(
            write_shard, "destination long"
        )
        written_df.write.format("noop").mode("append").save()


def _encode_shard(
    levels: Iterable[tuple[NgramLevel, NgramTotals, NgramTotals | None]],
    discount: float,
    model: LanguageModel,
) -> np.ndarray:
    encoded = []
    values = np.zeros(1)
    probabilities = np.ones(1)
    for level, totals, context in levels:
        if context is None:
            gains = 1
            probabilities = (totals.counts + PSEUDO_COUNT) / model.smoothed_tokens
        else:
            lower_order_probs = probabilities[level.parents]
            gains = 1 + np.maximum(totals.counts - discount, 0) / (
                context.freed * lower_order_probs
            )
            probabilities = context.freed / context.counts * lower_order_probs * gains
        backoffs = np.where(totals.freed > 0, totals.freed / totals.counts, 1)
        parent_count = len(values)
        values = values[level.parents] + np.log10(gains * backoffs)
        encoded.append(
            encode_level(parent_count, level.parents, level.symbols[-1], values)
        )
    return concat_with_header(encoded)


def _score_wave(texts: DataFrame, model: LanguageModel) -> DataFrame:
    lexicon = Lexicon(model.folder, model.lexicon_parts)
    with ExitStack() as stack:
        with written_for_a_while(tokenize(texts)) as blocks:
            encoded_blocks = stack.enter_context(
                written_for_a_while(lexicon.look_up(blocks))
            )
        explode_expr = "posexplode(arrays_zip(digests, n_tokens, n_known, log_counts)) AS (asker, it)"
        return materialize_to_files(
            encoded_blocks.selectExpr("block", explode_expr)
            .join(
                _compute_context_adjustments(encoded_blocks, model), ["block", "asker"]
            )
            .selectExpr(
                "it.digests AS digest",
                "it.n_tokens",
                "it.n_known",
                f"it.log_counts - it.n_tokens * log10({model.smoothed_tokens!r}D) AS base_score",
                f"base_score + quanta * {QUANTIZATION_STEP}D AS score",
            )
        )


def _compute_context_adjustments(
    encoded_blocks: DataFrame, model: LanguageModel
) -> DataFrame:
    """Compute how much the n-gram contexts add to each text's base score.

    Rows are keyed by `block` and `asker`, the text's index within its block. `quanta` is the
    adjustment in units of `QUANTIZATION_STEP`.
    """
    ngram_cols = ngram_column_names(model.order)

    def build_requests(batches: Batches) -> Batches:
        for block, symbols in iter_block_ngrams(batches, model.order):
            text_indices = np.repeat(
                np.arange(len(block["n_tokens"]), dtype=np.int32), block["n_tokens"]
            )
            shards = model.shards_of(symbols)
            sort_order = packets.argsort_by_destination(shards, symbols)
            columns = zip([*ngram_cols, "asker"], [*symbols, text_indices], strict=True)
            yield packets.pack(
                shards[sort_order],
                block["block"],
                {name: values[sort_order] for name, values in columns},
            )

    def look_up_ngrams(batches: Batches) -> Batches:
        load_trie = lru_cache(maxsize=1)(
            lambda file: NgramTrie(unbundle(map_file(file)))
        )
        for shard, requests in iter_destination_batches(batches):
            paths = [packets.unpack(requests, name) for name in ngram_cols]
            quanta = load_trie(model.shard_file(shard)).deepest_values(paths)
            request_indices = np.repeat(np.arange(len(requests)), requests["size"])
            combiner = packets.ShuffleCombiner(
                request_indices, {"asker": packets.unpack(requests, "asker")}
            )
            partial_sums = combiner.packets(
                shard, {"up": quanta.clip(0), "down": (-quanta).clip(0)}
            )
            yield partial_sums.set_column(
                0, "destination", requests["sender"].take(partial_sums["destination"])
            )

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        text_indices, positive, negative = (
            packets.unpack(partial_sums, name) for name in ("asker", "up", "down")
        )
        quanta = np.bincount(text_indices, positive - negative)
        block_ids = pa.repeat(partial_sums["destination"][0], len(quanta))
        return pa.table(
            {"block": block_ids, "asker": np.arange(len(quanta)), "quanta": quanta}
        )

    blocks = encoded_blocks.select("block", "n_tokens", "ids")
    return (
        partition_by_destination(
            blocks.mapInArrow(
                build_requests, packets.packet_ddl([*ngram_cols, "asker"])
            )
        )
        .mapInArrow(look_up_ngrams, packets.packet_ddl(["asker", "up", "down"]))
        .groupBy("destination")
        .applyInArrow(merge_partial_sums, "block long, asker long, quanta double")
    )
