"""Exact deduplication of an append-only Parquet table, using stateful streaming and only built-in functions.

The state is a streaming aggregate in RocksDB with no watermark, so it never expires. For each SHA-256 digest it
stores the id and location (file and row) of the first occurrence, the row to keep, and the group size. Text is not
stored: when a digest recurs, the first occurrence is read from its location and compared byte by byte. Duplicates
are partially aggregated before the shuffle, so even a text that makes up a third of the table is one row per task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from matchform.functions.sql import is_one_of
from matchform.llm.joins import (
    ROW,
    bloom_left_join,
    bloom_filter_rows,
    text_digest,
    select_texts,
    pack_row,
)
from matchform.operators.skew import skew_join
from matchform.session import ROCKSDB_STATE_SETTINGS, session_defaults
from matchform.sources.files import is_complete, glob_paths
from matchform.workspace import (
    new_scratch_path,
    materialize,
    materialize_with_metrics,
    temporary_scratch,
)

# Micro-batches are large and infrequent, so unload the state store between them to free memory.
_STATE_STORE_CONFIG = ROCKSDB_STATE_SETTINGS | {
    "spark.sql.streaming.stateStore.unloadOnCommit": "true"
}

_LOCATION_TYPE = "struct<doc_id: bigint, file: string, position: bigint>"
_ARRIVALS_SCHEMA = f"digest binary, place {_LOCATION_TYPE}"
_ENTRIES_SCHEMA = f"digest binary, keeper {_LOCATION_TYPE}, group_size bigint"
_COLLISIONS_SCHEMA = f"digest binary, place {_LOCATION_TYPE}, other_text string"


@dataclass(frozen=True)
class ExactDeduplicator:
    """Finds duplicate texts in the Parquet table at `source`, persisting state in `folder` between runs.

    Files may be appended to the table but not modified, because the state references their rows. `files_per_batch`
    limits the work between commits; by default, each run processes all new files in one micro-batch.
    """

    spark: SparkSession
    source: str
    schema: StructType
    folder: str
    files_per_batch: int | None = None

    @classmethod
    def over(cls, docs: DataFrame) -> "ExactDeduplicator":
        """Create a deduplicator and run it on `docs`, staging the input first unless it is a whole Parquet table."""
        spark = docs.sparkSession
        return cls(
            spark,
            _parquet_location(docs),
            docs.schema,
            new_scratch_path(spark, "exact-dedup"),
        ).advance()

    def digest(self) -> Column:
        """Return the state key for `text`. A weaker hash causes more comparisons but does not change decisions."""
        return text_digest()

    def advance(self) -> "ExactDeduplicator":
        """Process the files added since the last run, resuming from the checkpoint if that run was interrupted."""
        reader = self.spark.readStream.schema(self.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        stream = self._located(reader.parquet(_as_glob(self.source)))
        new_rows = stream.selectExpr(
            "digest", "place", "place.file", "current_timestamp() AS seen_at"
        )
        # The second grouping set adds one row per file, which identifies the input files of each micro-batch.
        state = new_rows.groupingSets([["digest"], ["file"]], "digest", "file").agg(
            expr("min(struct(seen_at, place)).place AS first"),
            expr("max(place) AS keeper"),
            expr("count(*) AS group_size"),
        )
        writer = (
            state.writeStream.outputMode("update")
            .foreachBatch(self._record)
            .trigger(availableNow=True)
        )
        with session_defaults(self.spark, _STATE_STORE_CONFIG):
            writer.start(
                checkpointLocation=f"{self.folder}/checkpoint"
            ).awaitTermination()
        return self

    def decisions(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and the text's `digest` for every processed row.

        Texts are compared byte by byte, with null treated as empty. Each duplicate group keeps exactly one row: the
        one with the largest `doc_id`, where null sorts lowest. Ties go to the last row in storage order.
        """
        return self._decided().selectExpr(
            "place.doc_id", "keeper.doc_id AS keep_id", "group_size", "kept", "digest"
        )

    def kept_rows(self) -> DataFrame:
        """Return the source table, deduplicated according to `decisions`."""
        duplicates = materialize(
            self._decided().filter("NOT kept").select("place", "kept"), "dropped-copies"
        )
        source_rows = self._located(self._table(), pack_row()).select("place", ROW)
        return (
            bloom_left_join(source_rows, duplicates, ["place"])
            .filter("kept IS NULL")
            .select(f"{ROW}.*")
        )

    def _record(self, updates: DataFrame, batch_id: int) -> None:
        """Log a micro-batch's rows, the duplicate groups they updated, and any hash collisions."""
        with temporary_scratch(self.spark):
            file_metrics = {
                "new": "collect_set(file)",
                "hit": "collect_set(if(file IS NULL, first.file, NULL))",
            }
            updates, file_metrics = materialize_with_metrics(
                updates.filter("group_size > 1 OR file IS NOT NULL"),
                "changes",
                file_metrics,
            )
            new_rows = self._rows_in(file_metrics["new"])
            duplicate_groups = updates.filter("file IS NULL")
            self._append("arrivals", batch_id, new_rows.select("digest", "place"))
            if file_metrics["hit"]:
                self._append(
                    "entries",
                    batch_id,
                    duplicate_groups.select("digest", "keeper", "group_size"),
                )
                self._append(
                    "collisions",
                    batch_id,
                    _find_hash_collisions(
                        new_rows, duplicate_groups, self._rows_in(file_metrics["hit"])
                    ),
                )

    def _decided(self) -> DataFrame:
        processed_rows = self._log("arrivals", _ARRIVALS_SCHEMA)
        collisions = self._log("collisions", _COLLISIONS_SCHEMA)
        latest_aggs = [F.max(name).alias(name) for name in ("keeper", "group_size")]
        groups = (
            self._log("entries", _ENTRIES_SCHEMA)
            .groupBy(col("digest").alias("group"))
            .agg(*latest_aggs)
        )
        members = processed_rows.withColumn("group", col("digest"))
        if not collisions.isEmpty():
            members, groups = _regroup_by_text(processed_rows, groups, collisions)
        return skew_join(
            members, materialize(groups, "copy-groups"), ["group"], "left"
        ).selectExpr(
            "digest",
            "place",
            "coalesce(keeper, place) AS keeper",
            "coalesce(group_size, 1L) AS group_size",
            "keeper IS NULL OR keeper = place AS kept",
        )

    def _located(self, source_df: DataFrame, *extra_columns: Column) -> DataFrame:
        location_expr = "struct(bigint(doc_id) AS doc_id, source.file_path AS file, source.row_index AS position)"
        texts = select_texts(
            source_df,
            source_df.metadataColumn("_metadata").alias("source"),
            *extra_columns,
        )
        return texts.withColumns(
            {"digest": self.digest(), "place": expr(location_expr)}
        ).drop("source", "doc_id")

    def _table(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.source)

    def _rows_in(self, files: list[str]) -> DataFrame:
        return self._located(self._table()).filter(
            is_one_of("place.file", files) if files else "false"
        )

    def _append(self, log_name: str, batch_id: int, df: DataFrame) -> None:
        path = f"{self.folder}/{log_name}/{batch_id}"
        if not is_complete(self.spark, path):
            df.write.mode("overwrite").parquet(path)

    def _log(self, log_name: str, schema: str) -> DataFrame:
        success_markers = glob_paths(self.spark, f"{self.folder}/{log_name}/*/_SUCCESS")
        return self.spark.read.schema(schema).parquet(
            *(path.removesuffix("/_SUCCESS") for path in success_markers)
        )


def _find_hash_collisions(
    new_rows: DataFrame, duplicate_groups: DataFrame, source_rows: DataFrame
) -> DataFrame:
    """Return the new rows that have the same digest as a group's first occurrence but different text."""
    first_locations = duplicate_groups.selectExpr("first AS place")
    first_rows = bloom_filter_rows(source_rows, first_locations, ["place"]).join(
        first_locations, "place", "left_semi"
    )
    pairs = bloom_filter_rows(new_rows, duplicate_groups, ["digest"]).join(
        first_rows.selectExpr("digest", "text AS first"), "digest"
    )
    return pairs.filter("binary(text) != binary(first)").selectExpr(
        "digest", "place", "text AS other_text"
    )


def _regroup_by_text(
    processed_rows: DataFrame, groups: DataFrame, collisions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split groups with hash collisions by their text, and return the updated members and groups."""
    colliding_digests = collisions.select("digest").distinct()
    members = processed_rows.join(collisions, ["digest", "place"], "left").selectExpr(
        "digest",
        "place",
        "coalesce(concat(digest, binary(':'), binary(other_text)), digest) AS group",
    )
    split_groups = (
        members.join(colliding_digests, "digest", "left_semi")
        .groupBy("group")
        .agg(expr("max(place) AS keeper"), expr("count(*) AS group_size"))
    )
    return members, groups.join(
        colliding_digests.toDF("group"), "group", "left_anti"
    ).unionByName(split_groups)


def _parquet_location(docs: DataFrame) -> str:
    """Return the source path if `docs` is a plain read of one Parquet table, else write a copy and return its path."""
    spark = docs.sparkSession
    plan = docs._jdf.queryExecution().analyzed()
    if plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet":
        root = plan.relation().location().rootPaths().mkString("\n")
        if root and "\n" not in root:
            if set(spark.read.schema(docs.schema).parquet(root).inputFiles()) == set(
                docs.inputFiles()
            ):
                return root
    staging_path = new_scratch_path(spark, "documents")
    docs.write.parquet(staging_path)
    return staging_path


def _as_glob(path: str) -> str:
    """Convert a path to an equivalent glob, which is the only way to pass a single file to a file stream source."""
    return f"{path[:-1]}[{path[-1]}]" if path[-1].isalnum() else path
