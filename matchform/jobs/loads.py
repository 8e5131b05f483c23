"""Incremental jobs that ingest the shot log in yearly loads and can be safely restarted at any point.

A load's name contains its latest `received_at` and a checksum of its rows. This lets a later run distinguish
already merged loads from new or changed ones, regardless of their timestamps.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from matchform.features.incremental import IncrementalFeatures
from matchform.functions.numbers import nan_to_null
from matchform.functions.sql import (
    call,
    is_one_of,
    literal,
    to_aliased_columns,
    to_column_map,
)
from matchform.sources.commits import KeyedTable
from matchform.vocabulary import SHOT_COLUMNS, SHOT_VERSION_ORDER
from matchform.workspace import temporary_scratch

_LOAD_END_FORMAT = "%Y%m%dT%H%M%S%f"
_EMPTY_LOAD = "empty"
_DELIVERED_COLUMNS = ("shot_id", "match_id", "h_a", "result", "xg", "received_at")
_LATEST_SHOT_COLUMNS = (*_DELIVERED_COLUMNS, "first_received_at")
_FILE_ID = "xxhash64(_metadata.file_path)"


def yearly_loads(
    shots: DataFrame,
    columns: Sequence[str] = _DELIVERED_COLUMNS,
    cutoffs: Sequence[datetime] = (),
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the name and rows of one load per calendar year, oldest first. Loads are also split at `cutoffs`.

    The checksum covers `columns` and is independent of row order. Each load is a range filter pushed down to the
    scan. An empty log yields one load, so that the tables are still created.
    """
    row_hash = call("xxhash64", [f"{name}, {name} IS NULL" for name in columns])
    period = {
        "year": "year(received_at)",
        "cuts_passed": f"size(filter({literal(cutoffs)}, cut -> cut < received_at))",
    }
    agg_exprs = {
        "first": "min(received_at)",
        "last": "max(received_at)",
        "total": f"sum({row_hash}::decimal(28))",
    }
    loads = (
        shots.groupBy(*to_aliased_columns(period))
        .agg(*to_aliased_columns(agg_exprs))
        .select(*agg_exprs)
        .collect()
    )
    if any(load["last"] is None for load in loads):
        raise ValueError("Some shots have no received_at, and so belong to no load")
    if not loads:
        yield _EMPTY_LOAD, shots
    for start, end, checksum in sorted(loads):
        load_df = shots.filter(
            f"received_at >= {literal(start)} AND received_at <= {literal(end)}"
        )
        yield f"{end.strftime(_LOAD_END_FORMAT)}_{int(checksum) % 2**64:016x}", load_df


class ShotLogFileIndex:
    """Index of shot-log files by `received_at` year, used for file pruning.

    Spark cannot skip Parquet data on a TIMESTAMP_NTZ column, so a load's range filter alone scans the whole log.
    """

    def __init__(self, shots: DataFrame):
        self._shots = shots

    def pruned(self, load_name: str, load_df: DataFrame) -> DataFrame:
        """Restrict one of the log's yearly loads to the files containing its year. The rows are unchanged."""
        file_ids = (
            None
            if load_name == _EMPTY_LOAD
            else self._by_year.get(_parse_load_end(load_name).year)
        )
        return load_df.filter(is_one_of(_FILE_ID, file_ids)) if file_ids else load_df

    @cached_property
    def _by_year(self) -> dict[int, list[int]]:
        """File IDs by year, from one pass over `received_at`. Empty unless the log is a plain multi-file scan."""
        if not _is_plain_scan(self._shots) or len(self._shots.inputFiles()) < 2:
            return {}
        try:
            year_files = self._shots.selectExpr(
                "year(received_at) AS year", f"{_FILE_ID} AS file"
            )
        except AnalysisException:
            return {}
        return dict(
            year_files.distinct()
            .groupBy("year")
            .agg(*to_aliased_columns({"files": "collect_list(file)"}))
            .collect()
        )


def merge_shot_load(table: KeyedTable, load_name: str, load_df: DataFrame) -> None:
    """Upsert one load into the latest-shots table. The merge is idempotent and accepts loads in any order."""
    versions = load_df.withColumns(
        to_column_map({"xg": nan_to_null("xg"), "first_received_at": "received_at"})
    )
    versions = versions.select(*_LATEST_SHOT_COLUMNS)
    agg_exprs = {
        "latest": f"max({call('struct', SHOT_VERSION_ORDER)})",
        "first_received_at": "min(first_received_at)",
    }
    with temporary_scratch(table.spark):
        if table.is_started():
            versions = versions.unionByName(
                table.read(keys_in=load_df.select("shot_id").distinct())
            )
        merged = versions.groupBy("shot_id").agg(*to_aliased_columns(agg_exprs))
        table.upsert(
            load_name, merged.select("*", "latest.*").select(*_LATEST_SHOT_COLUMNS)
        )


def load_latest_shots(shots: DataFrame, path: str) -> DataFrame:
    """Upsert the latest version of each shot into the table at `path`, tracking when it was first received.

    `shots` may be the whole log or any subset, in any order. Every new or changed year is merged.
    """
    table = KeyedTable(
        shots.sparkSession, path, ["shot_id"], bucketed=True, rarely_revised=True
    )
    file_index = ShotLogFileIndex(shots)
    for name, load_df in yearly_loads(shots):
        if not table.has(name):
            merge_shot_load(table, name, file_index.pruned(name, load_df))
    return table.read()


def load_features(shots: DataFrame, output_dir: str) -> DataFrame:
    """Incrementally update the feature table under `output_dir`. `first_load` is the year a row first appeared.

    `shots` may be the whole log or only new rows. Rows are not deduplicated, so a previously loaded period cannot
    be merged again: if its rows have changed, ValueError is raised and nothing is modified.
    """
    store = IncrementalFeatures(shots.sparkSession, output_dir)
    started_loads = {
        name: _parse_load_end(name)
        for name in store.matches.names()
        if name != _EMPTY_LOAD
    }
    loads = dict(
        yearly_loads(
            shots, [*SHOT_COLUMNS, "received_at"], list(started_loads.values())
        )
    )
    for name in loads.keys() - started_loads.keys() - {_EMPTY_LOAD}:
        if started_loads and _parse_load_end(name) <= max(started_loads.values()):
            raise ValueError(
                f"The shots received by {_parse_load_end(name)} are not those loaded before; load a new folder"
            )
    file_index = ShotLogFileIndex(shots)
    # A load interrupted after its shots were merged resumes from the persisted state.
    for name, load_df in (dict.fromkeys(started_loads, shots.limit(0)) | loads).items():
        if not store.features.has(name):
            store.add_shots(name, file_index.pruned(name, load_df))
    features = store.features.read().join(
        store.features.first_commits("first_load"), "match_id"
    )
    return features.withColumns(
        to_column_map({"first_load": "int(left(first_load, 4))"})
    )


def _is_plain_scan(df: DataFrame) -> bool:
    """Return whether `df` only filters and projects a file scan. Deduplication, for example, loses the source file."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def _parse_load_end(load_name: str) -> datetime:
    return datetime.strptime(load_name.partition("_")[0], _LOAD_END_FORMAT)
