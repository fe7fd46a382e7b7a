"""Per-stage and end-to-end tests for the corpus pipeline."""

import struct
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

import corpus_pipeline
from fieldhouse.llm import settings
from fieldhouse.llm.pseudonyms import Pseudonymizer
from fieldhouse.operators.frames import create_literal_df
from tests.llm import support
from tests.support.compare import collect, group_by
from tests.support.measure import workers_per_task

# The benchmark item, low-quality documents and PII are synthetic test data.
BENCHMARK_ITEM = support.prose("item", 30)
PII_TEXT = (
    f"{support.prose('private')} Write to jo.7@example.com before September 3, 2001."
)
CLEAN_DOCS = [
    (doc_id, support.prose(doc_id, 100 + 40 * doc_id)) for doc_id in range(100, 130)
]
LOW_QUALITY_DOCS = [
    (doc_id, support.prose(doc_id).replace(" ", "### ")) for doc_id in range(200, 210)
]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1]),
    (301, CLEAN_DOCS[1][1].replace(" ", "  ") + " Edited."),
]
LEAK_AND_PII_DOCS = [
    (400, f"{support.prose('leak')} {BENCHMARK_ITEM}"),
    (500, PII_TEXT),
]


def documents(spark, rows):
    return support.make_df(spark, rows).selectExpr(
        "*",
        "string(NULL) AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, 1) for doc_id, _ in CLEAN_DOCS[::2]] + [
        (doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCS[::2]
    ]
    tables = {
        "documents": documents(
            spark,
            [
                *CLEAN_DOCS,
                *LOW_QUALITY_DOCS,
                *DUPLICATE_DOCS,
                *LEAK_AND_PII_DOCS,
                (600, None),
            ],
        ),
        "labels": create_literal_df(
            spark, [*labels, (500, 1)], "doc_id bigint, quality int"
        ),
        "benchmark": create_literal_df(
            spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    pieces = group_by(
        collect(corpus_pipeline.run(spark, folder).sort("piece")), "doc_id"
    )
    rewritten, pii_counts = Pseudonymizer(settings.get_pseudonym_key(spark)).rewrite(
        PII_TEXT
    )
    expected = dict([*CLEAN_DOCS, (500, rewritten)])
    assert pii_counts.total() == 2 and pieces.keys() == expected.keys()
    tokenizer = Tokenizer.from_file(settings.get_tokenizer_path(spark))
    for doc_id, text in expected.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert b"".join(row["ids"] for row in pieces[doc_id]) == struct.pack(
            f"<{len(ids)}I", *ids
        )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", [1, 2, 3, 4, 5, 7]),
        ("near_duplicates", [2, 3, 9, 10]),
        ("decontamination", [400]),
        ("pseudonyms", []),
    ],
)
def test_stage_preserves_schema_and_drops_only_expected_rows(
    spark, folder, name, dropped
):
    rows = [*support.make_edge_case_rows(), *LEAK_AND_PII_DOCS]
    input_df = documents(spark, rows)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, input_df, folder)
    assert result_df.dtypes == input_df.dtypes
    output = collect(result_df)
    support.assert_extra_columns_intact(output)
    assert Counter([*(r["doc_id"] for r in output), *dropped]) == Counter(
        r[0] for r in rows
    )
    assert all(
        row["n_chars"] == len(row["text"]) for row in output if row["text"] is not None
    )


def test_packing_keeps_all_edge_case_rows(spark, folder):
    pieces = corpus_pipeline.pack_sequences(
        spark, documents(spark, support.make_edge_case_rows()), folder
    )
    assert pieces.filter("piece = 0").count() == len(support.make_edge_case_rows())


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_returns_no_rows_for_empty_input(spark, folder, stage):
    assert stage(spark, documents(spark, []), folder).collect() == []


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_uses_at_most_one_python_worker_per_task(
    spark, folder, stage, monkeypatch
):
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path):
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    result_df = stage(
        spark,
        documents(spark, [*CLEAN_DOCS, *DUPLICATE_DOCS, *LEAK_AND_PII_DOCS]),
        folder,
    )
    assert max(map(workers_per_task, [*written_dfs, result_df])) == 1
