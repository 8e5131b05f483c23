"""Streaming jobs that consume the shot feed."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matchform.features.incremental import IncrementalFeatures, IncrementalTeamForm
from matchform.features.matches import valid_matches_from_rollups, roll_up_shots
from matchform.functions.sql import to_aliased_columns
from matchform.operators.running import latest_per_key
from matchform.operators.skew import build_hot_key_filter
from matchform.session import (
    ROCKSDB_STATE_SETTINGS,
    session_defaults,
    get_shuffle_partitions,
    estimate_tasks_for_rows,
)
from matchform.sources.commits import AppendTable, KeyedTable
from matchform.streaming.base import StreamJob, batch_name, days_covered
from matchform.vocabulary import FORM_WINDOW
from matchform.workspace import materialize, temporary_scratch

# Deduplication key. The timestamp comes first so that sorting by this key matches the storage order.
DELIVERY_KEY = ("received_at", "shot_id", "match_id")


class ShotIngestStream(StreamJob):
    """Deduplicates incoming shots and appends them to `landed`, or to `quarantine` if `match_id` is null.

    Each batch is deduplicated against the stored tables. Duplicates share the same `received_at`, so only the
    days covered by the batch are checked, and no streaming state accumulates.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.landed = AppendTable(spark, f"{output_dir}/landed")
        self.quarantine = AppendTable(spark, f"{output_dir}/quarantine")

    def result(self) -> DataFrame:
        """Count landed rows, quarantined rows and distinct matches per arrival date."""
        stored = self.landed.read().unionByName(self.quarantine.read())
        count_exprs = {
            "landed_rows": "count(match_id)",
            "quarantined_rows": "count_if(match_id IS NULL)",
            "matches": "count(DISTINCT match_id)",
        }
        return stored.groupBy(
            *to_aliased_columns({"received_day": "date(received_at)"})
        ).agg(*to_aliased_columns(count_exprs))

    def _writer(self, shots: DataFrame) -> DataStreamWriter:
        return shots.writeStream.foreachBatch(self._land)

    def _land(self, shots: DataFrame, batch_id: int) -> None:
        with temporary_scratch(shots.sparkSession):
            # Every scan of a micro-batch reads all its columns, so materialize just the keys for planning.
            keys = materialize(shots.select(*DELIVERY_KEY), "delivery-keys")
            date_filter = days_covered(keys, "received_at").format("received_at")
            hot_key_filter = build_hot_key_filter(keys, DELIVERY_KEY)
            if hot_key_filter is not None:
                deduplicated_hot_rows = latest_per_key(
                    shots.filter(hot_key_filter), DELIVERY_KEY, ["received_at"]
                )
                shots = shots.filter(f"NOT {hot_key_filter}").union(
                    deduplicated_hot_rows
                )
            for table, routing_filter in (
                (self.landed, "match_id IS NOT NULL"),
                (self.quarantine, "match_id IS NULL"),
            ):
                existing = (
                    table.read().filter(date_filter)
                    if table.is_started()
                    else keys.limit(0)
                )
                num_partitions = estimate_tasks_for_rows(
                    self.spark,
                    keys.filter(routing_filter)
                    .union(existing.select(*DELIVERY_KEY))
                    .count(),
                )
                table.append(
                    batch_name(batch_id),
                    _deduplicate_deliveries(
                        shots.filter(routing_filter), existing, num_partitions
                    ),
                )


class MatchTableStream(StreamJob):
    """Upserts each match's metadata and shot totals, at a per-batch cost that is independent of table size.

    Spark's state store holds one aggregate row per match across `state_partitions` partitions, a count that is fixed
    on the first run. By default it equals the session's shuffle partition count, and the store is RocksDB.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, state_partitions: int | None = None
    ):
        super().__init__(spark, output_dir)
        self.matches = KeyedTable(spark, f"{output_dir}/matches", ["match_id"])
        self._state_partitions = state_partitions

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        # There is no per-query option for state partitions, so override the session config that is copied on start.
        original_partitions = get_shuffle_partitions(self.spark)
        self.spark.conf.set(
            "spark.sql.shuffle.partitions",
            self._state_partitions or original_partitions,
        )
        try:
            with session_defaults(self.spark, ROCKSDB_STATE_SETTINGS):
                return super().start(*streams, **trigger)
        finally:
            self.spark.conf.set("spark.sql.shuffle.partitions", original_partitions)

    def result(self) -> DataFrame:
        return self.matches.read()

    def _writer(self, shots: DataFrame) -> DataStreamWriter:
        return (
            roll_up_shots(shots)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply)
        )

    def _apply(self, rollups: DataFrame, batch_id: int) -> None:
        if self.matches.has(batch_name(batch_id)):
            # The batch is already committed, but must still be evaluated to update the aggregation state.
            rollups.write.format("noop").mode("append").save()
        else:
            self.matches.upsert(
                batch_name(batch_id), valid_matches_from_rollups(rollups)
            )


class TeamFormStream(StreamJob):
    """Incrementally updates each team's current form, for use in scoring its next match."""

    def __init__(self, spark: SparkSession, output_dir: str, window: int = FORM_WINDOW):
        super().__init__(spark, output_dir)
        self.tables = IncrementalTeamForm(spark, output_dir, window)

    def result(self) -> DataFrame:
        return self.tables.teams.read()

    def _writer(self, shots: DataFrame) -> DataStreamWriter:
        return shots.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.tables.add_shots(
                batch_name(batch_id), batch_df
            )
        )


class FeatureStream(StreamJob):
    """Incrementally updates the feature table. After each batch it equals a full rebuild from all shots so far."""

    def __init__(self, spark: SparkSession, output_dir: str, window: int = FORM_WINDOW):
        super().__init__(spark, output_dir)
        self.tables = IncrementalFeatures(spark, output_dir, window)

    def result(self) -> DataFrame:
        return self.tables.features.read()

    def _writer(self, shots: DataFrame) -> DataStreamWriter:
        return shots.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.tables.add_shots(
                batch_name(batch_id), batch_df
            )
        )


def _deduplicate_deliveries(
    shots: DataFrame, existing: DataFrame, num_partitions: int
) -> DataFrame:
    """Return one row per `DELIVERY_KEY` not in `existing`, ordered by `received_at`, using one shuffle and one sort."""
    existing_keys = existing.selectExpr(*DELIVERY_KEY, "true AS _seen")
    combined = shots.selectExpr("*", "false AS _seen").unionByName(
        existing_keys, allowMissingColumns=True
    )
    deduplicated = latest_per_key(
        combined.repartitionByRange(num_partitions, *DELIVERY_KEY),
        DELIVERY_KEY,
        ["_seen"],
    )
    return (
        deduplicated.filter("NOT _seen")
        .drop("_seen")
        .sortWithinPartitions("received_at")
    )
