"""Tests for when a join may broadcast a table through the Spark driver."""

import pytest

from fitloom.operators import joins


@pytest.mark.parametrize("rows_per_salt", [1_000, 10], ids=["even", "salted"])
def test_oversized_lookup_is_not_auto_broadcast(
    spark, monkeypatch, capsys, rows_per_salt
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", rows_per_salt)
    df = spark.range(100).selectExpr("id", "id % 5 key")
    lookup_df = spark.range(5).selectExpr("id key", "-id x")
    joined_df = joins.lookup_join(df, lookup_df, ["key"])
    assert sorted((row.id, row.x) for row in joined_df.collect()) == [
        (i, -(i % 5)) for i in range(100)
    ]
    joined_df.explain()
    assert "SortMergeJoin" in capsys.readouterr().out
