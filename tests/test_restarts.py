"""Test incremental loads and streams across restarts and with late-arriving data."""

from datetime import date, datetime

import pytest

from matchform.features.incremental import IncrementalFeatures
from matchform.features.table import match_features
from matchform.jobs.loads import load_features
from matchform.sources.files import glob_paths
from matchform.sources.tables import read_table
from matchform.streaming.shots import TeamFormStream
from matchform.workspace import get_checkpoint_dir
from tests.comparing import assert_same_rows
from tests.made_up import SCHEMAS, make_shot, write_file, write_tables

NOON = datetime(2024, 1, 3, 12)
FORECAST = {
    "model_name": "m",
    "match_id": 1,
    "scored_at": NOON,
    "prob_away": 0.2,
    "prob_draw": 0.2,
    "prob_home": 0.6,
}
QUOTE = {
    "match_id": 1,
    "bookmaker": "b",
    "odds_away": 4.0,
    "odds_draw": 4.0,
    "odds_home": 2.0,
}


class FileStreamSource:
    """A landing directory for Parquet files and the streaming DataFrame that reads it."""

    def __init__(self, spark, base_dir, table_name):
        self.folder = base_dir / table_name
        self.table = table_name
        self.folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[table_name]).parquet(
            str(self.folder)
        )

    def deliver(self, *rows):
        write_file(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            self.table,
            list(rows),
        )
        return self.stream


def test_team_is_deleted_when_its_only_match_is_reassigned(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "shot_log")
    job_dir = str(tmp_path / "job")
    TeamFormStream(spark, job_dir).catch_up(
        source.deliver(make_shot(1, 10, "Typo", "B"), make_shot(2, 10, "C", "D"))
    )
    teams_df = TeamFormStream(spark, job_dir).catch_up(
        source.deliver(make_shot(1, 9, "A", "B"))
    )
    assert_same_rows(
        teams_df.select("team", "roll_xg"),
        [("A", 1.0), ("B", 0.0), ("C", 0.5), ("D", 0.0)],
    )


def test_feature_load_rejects_new_shots_at_or_before_watermark(spark, tmp_path):
    def run_load(name, *extra_shots):
        log_dir = write_tables(
            tmp_path / name,
            shot_log=[
                make_shot(1, 0, "A", "B"),
                make_shot(2, 7, "A", "B"),
                *extra_shots,
            ],
        )
        return load_features(
            read_table(spark, log_dir, "shot_log"), str(tmp_path / "job")
        )

    run_load("first")
    for received_at in (datetime(2024, 12, 1), datetime(2020, 1, 1)):
        with pytest.raises(ValueError, match="not those loaded before"):
            run_load(
                str(received_at.year),
                make_shot(1, 0, "A", "B", received_at=received_at),
            )
    assert run_load("unchanged").count() == 1


def test_incremental_lookback_matches_full_recompute_and_leaves_no_scratch_files(
    spark, awkward_dir, tmp_path
):
    shots_df = read_table(spark, awkward_dir, "shot_log")
    job = IncrementalFeatures(spark, str(tmp_path), window=2)
    is_late = "coalesce(date >= '2024-03-09' AND match_id % 9 = 4, false)"
    scratch_paths = glob_paths(spark, f"{get_checkpoint_dir(spark)}/matchform-*/*")
    job.add_shots("first", shots_df.filter(f"NOT {is_late}"))
    job.add_shots("second", shots_df.filter(is_late))
    assert (
        glob_paths(spark, f"{get_checkpoint_dir(spark)}/matchform-*/*") == scratch_paths
    )
    assert_same_rows(job.features.read(), match_features(shots_df, window=2))
