"""Queries that run each corpus operator with production settings, given (spark, data_dir).

`data_dir` contains the Parquet tables `documents` (doc_id, text, source), `labels` (doc_id,
quality), `benchmark` (item_id, text) and `pages` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, crc32, expr, sort_array, xxhash64

from fieldhouse.llm import settings
from fieldhouse.llm.curriculum import count_words, assign_schedules, order_curriculum
from fieldhouse.llm.decontamination import find_leaks
from fieldhouse.llm.identifiers import IDENTIFIER_KINDS
from fieldhouse.llm.language_model import fit_language_model, score_texts
from fieldhouse.llm.lexical_search import build_index, search
from fieldhouse.llm.main_text import extract_main_text
from fieldhouse.llm.packing import tokenize_and_split, pack_pieces
from fieldhouse.llm.pseudonyms import pseudonymize
from fieldhouse.llm.quality_classifier import fit_quality_model, score_quality
from fieldhouse.llm.quality_rules import (
    REPORTED_COUNTS,
    apply_quality_rules,
    learn_decision_list,
)
from fieldhouse.llm.sharding import assign_shards, link_by_shared_keys, passage_hashes
from fieldhouse.llm.simhash import find_near_duplicates
from fieldhouse.llm.url_filter import classify_urls
from fieldhouse.session import materialize_to_files
from fieldhouse.sources.feeds import read_table, repartition_if_needed


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, along with replacement counts."""
    documents = _read_documents(spark, data_dir)
    pseudonymized = pseudonymize(
        documents, settings.get_pseudonym_key(spark), counts="found"
    )
    return pseudonymized.selectExpr(
        "doc_id",
        "text",
        f"{' + '.join(f'found.{kind}' for kind in IDENTIFIER_KINDS)} AS n_replaced",
        *(f"found.{kind} AS n_{kind}" for kind in IDENTIFIER_KINDS),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts across shards.

    Identical texts are co-located, and documents that share a long line tend to share a shard.
    """
    documents = materialize_to_files(
        _read_documents(spark, data_dir)
        .fillna({"text": ""})
        .select(
            "doc_id",
            expr("octet_length(text) + 8L AS size"),
            crc32("text").alias("text_crc32"),
            xxhash64("text").alias("content"),
            passage_hashes().alias("passages"),
        )
    )
    edges = link_by_shared_keys(documents, "content", "passages")
    return assign_shards(
        documents.drop("passages"), edges, settings.NUM_SHARDS, "content"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, and its checksum."""
    documents = _read_documents(spark, data_dir)
    pieces = tokenize_and_split(
        documents, settings.get_tokenizer_path(spark), settings.EOS_TOKEN_ID
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 20% holdout set's labels."""
    documents = _read_documents(spark, data_dir)
    is_held_out = _is_held_out(one_in=5)
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= settings.QUALITY_THRESHOLD).cast("int")
    return score_quality(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate component ID."""
    return find_near_duplicates(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit with a 10% holdout."""
    documents = _read_documents(spark, data_dir).withColumn(
        "held_out", _is_held_out(one_in=10)
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    return score_texts(documents, model).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{model.tokens}L AS train_tokens",
        "base_score",
        "score",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching site rule or glob."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(pages, settings.SITE_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict", "glob")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = repartition_if_needed(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html"), "page_id"
    )
    return extract_main_text(pages).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document for benchmark contamination, with the evidence for each leaked item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_leaks(_read_documents(spark, data_dir), benchmark).selectExpr(
        "doc_id", "size(leaks) > 0 AS contaminated", "size(leaks) AS n_leaks", "leaks"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the fixed limits and learned rules."""
    documents = _read_documents(spark, data_dir)
    rules = learn_decision_list(documents, read_table(spark, data_dir, "labels"))
    evaluated = apply_quality_rules(documents, rules)
    return evaluated.select("doc_id", *REPORTED_COUNTS, "base_failed", "kept", "rule")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the curriculum samples per document, and at which training steps."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    doc_sizes = materialize_to_files(
        repartition_if_needed(documents, "doc_id")
        .withColumn("size", count_words())
        .drop("text")
    )
    schedules = assign_schedules(doc_sizes, settings.MIX_SCHEDULES)
    return (
        order_curriculum(doc_sizes, schedules, settings.MIX_KNOTS)
        .groupBy("doc_id", "size", "source_size", "target", "source", "draw")
        .agg(
            F.sum("words").alias("taken"),
            sort_array(collect_list("position")).alias("positions"),
            sort_array(collect_list("step")).alias("steps"),
        )
        .drop("source", "draw")
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    index = build_index(_read_documents(spark, data_dir))
    return search(index, read_table(spark, data_dir, "benchmark"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def _is_held_out(one_in: int) -> Column:
    """Deterministically hold out about 1/`one_in` of the IDs. Null IDs are never held out."""
    return expr(f"crc32(string(doc_id)) % {one_in} <=> 0")
