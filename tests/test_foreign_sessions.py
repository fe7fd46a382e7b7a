"""Test writers in a SparkSession created outside the library."""

from fieldhouse.sources.warehouse import Warehouse

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def test_transaction_temporarily_caps_codegen_method_size_at_jit_limit(spark, tmp_path):
    session = spark.newSession()
    with Warehouse(session, str(tmp_path)).transaction():
        assert session.conf.get(HUGE_METHOD_LIMIT_KEY) == "8000"
    assert session.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None
