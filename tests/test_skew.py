"""Skew handling: a key with a third of all rows must be split across tasks."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tests.building import day, item, ticket
from tests.comparing import rows
from tillroll.operators.joins import skew_join, null_safe_join, join_lookup
from tillroll.session import default_settings

# Disable broadcast joins and scale the AQE skew thresholds down to the test data.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def test_join_lookup_splits_hot_key_between_aggregations(spark, capsys):
    facts_df = spark.range(90_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "md5(string(id)) AS value"
    )
    with default_settings(spark, SKEW_JOIN_CONF):
        joined_df = join_lookup(facts_df, facts_df.groupBy("key").count(), "key")
        result_df = (
            joined_df.groupBy("key", "value")
            .agg(F.sum("count").alias("sum"))
            .filter("sum > 999")
        )
        assert len(result_df.collect()) == 30_060
    result_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("limit", [1, 5, 1000])
def test_skew_join_matches_null_safe_join(spark, limit):
    facts_df = spark.range(6000).selectExpr(
        "nullif(if(id % 3 = 0, id % 400, id % 2), 1) AS key", "id"
    )
    lookup_df = spark.range(310).selectExpr("nullif(id % 300, 1) AS key", "id AS value")
    with default_settings(spark, SKEW_JOIN_CONF):
        actual = rows(skew_join(facts_df, lookup_df, "key", limit))
    assert actual == rows(null_safe_join(facts_df, lookup_df, "key"))
