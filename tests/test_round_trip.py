"""Test data loss counts for an export/import round trip."""

from fieldhouse.operators.export_types import count_round_trip_losses
from fieldhouse.operators.frames import create_literal_df


def test_counts_round_trip_losses_without_higher_order_functions(spark, capsys):
    schema = "id bigint, a double, b double, c double"
    loaded = [
        (1, -0.0, None, 1.5),
        (2, float("nan"), 0.1234, 0.4321),
        (3, 1.0, float("inf"), 2.0),
    ]
    imported = [(1, 0.0, None, 1.5), (2, None, 0.123, 0.432), (3, 1.0, None, 2.0)]
    input_dfs = (create_literal_df(spark, rows, schema) for rows in (loaded, imported))
    losses_df = count_round_trip_losses(*input_dfs, "id")
    losses_df.explain("formatted")
    assert "lambdafunction" not in capsys.readouterr().out
    assert losses_df.first() == (3, 1, 2, 2)
