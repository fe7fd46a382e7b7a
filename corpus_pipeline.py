"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

`DATA_DIR` contains the Parquet tables `documents`, `labels` and `benchmark`. Each stage takes the
session, the previous stage's output and that directory. All stages except the last preserve the
input columns, regardless of their names. Empty input produces empty output at every stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr, length

from fieldhouse.llm import settings
from fieldhouse.llm.decontamination import drop_contaminated
from fieldhouse.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from fieldhouse.llm.pseudonyms import pseudonymize
from fieldhouse.llm.quality_rules import drop_rejected, learn_decision_list
from fieldhouse.llm.simhash import drop_near_duplicates
from fieldhouse.llm.texts import unique_column_name
from fieldhouse.session import (
    create_session,
    short_lived_shuffles,
    materialize_to_files,
)
from fieldhouse.sources.feeds import read_table, repartition_if_needed


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop very short or repetitive texts and those rejected by rules learned from `labels`.

    Null and empty texts are dropped. Duplicate rows are kept or dropped together, and nulls in
    other columns have no effect. Long texts are evaluated without truncation.
    """
    return drop_rejected(
        docs, learn_decision_list(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates.

    Exact duplicates fall into the same group, as do all null and empty texts. Null ids sort last.
    Long texts are fingerprinted without truncation.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with a `benchmark` item, including all their duplicates.

    Null and empty texts are kept. Long texts are scanned without truncation.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize personal identifiers and adjust `n_chars` by the change in text length.

    All rows are kept, including duplicates, and nulls stay null. Long texts are processed in full.
    """
    original_length_col = unique_column_name(docs, "length")
    docs = pseudonymize(
        docs.withColumn(original_length_col, length("text")),
        settings.get_pseudonym_key(spark),
    )
    if "n_chars" in docs.columns:
        docs = docs.withColumn(
            "n_chars",
            expr(f"n_chars + coalesce(length(text) - {original_length_col}, 0)"),
        )
    return docs.drop(original_length_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and its position in a sequence.

    All rows are packed, including duplicates. A null or empty text yields only the EOS token.
    Long texts are split into full-length chunks plus a remainder.
    """
    chunks_df = tokenize_and_split(
        docs, settings.get_tokenizer_path(spark), settings.EOS_TOKEN_ID
    )
    return pack_pieces(chunks_df.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pseudonyms", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with short_lived_shuffles(spark):
        for _, stage in STAGES:
            docs = materialize_to_files(
                stage(spark, repartition_if_needed(docs, "doc_id"), sf_dir)
            )
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(create_session(), args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()
