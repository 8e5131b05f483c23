"""Tests for how often loads and streams shuffle full shot records."""

import pytest
from matchform.streaming.shots import ShotIngestStream

SHOT_EXPRS = (
    "id DIV 20 AS match_id",
    "'h' AS h_a",
    "'Goal' AS result",
    "abs(sin(id)) AS xg",
)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stream_deduplicates_heavily_repeated_records(spark, splitting, tmp_path):
    received_at_expr = "TIMESTAMP_NTZ '2024-06-01 00:00:00' AS received_at"
    shots_df = spark.range(3000).selectExpr(
        "least(id, 100) AS shot_id", "nullif(id % 2, 0) AS match_id", received_at_expr
    )
    feed_dir = str(tmp_path / "feed")
    job = ShotIngestStream(spark, str(tmp_path / "job"))
    for _ in range(2):
        shots_df.write.mode("append").parquet(feed_dir)
        daily_df = job.catch_up(
            spark.readStream.schema(shots_df.schema).parquet(feed_dir)
        )
    assert [tuple(row)[1:] for row in daily_df.collect()] == [(51, 51, 1)]
