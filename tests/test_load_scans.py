"""Tests for how much input and stored data loads and streams scan. All rows are synthetic."""

from datetime import datetime

import pytest

from matchform.features.incremental import IncrementalFeatures
from matchform.features.table import match_features
from matchform.jobs.loads import ShotLogFileIndex, load_features, yearly_loads
from tests.comparing import assert_same_rows
from tests.made_up import make_shot, write_file
from tests.measuring import count_scanned_rows

YEAR_END_TIMESTAMPS = [
    datetime(year, 12, 31, 23, 59, 59, 999_999) for year in (2022, 2023, 2024)
]


def make_shot_log(spark, directory, *rows_per_file):
    directory.mkdir()
    for index, rows in enumerate(rows_per_file):
        write_file(directory / f"part {index}%.parquet", "shot_log", rows)
    return spark.read.parquet(str(directory))


def test_feature_load_scans_only_files_for_its_year(spark, tmp_path, monkeypatch):
    rows_per_file = [
        [make_shot(n, n, "A", "B", received_at=timestamp)] * 10
        for n, timestamp in enumerate(YEAR_END_TIMESTAMPS[:2])
    ]
    shots_df = make_shot_log(spark, tmp_path / "log", *rows_per_file)
    original_add_shots = IncrementalFeatures.add_shots
    scan_counts = []

    def spy_add_shots(self, name, load_df):
        scan_counts.append(count_scanned_rows(load_df))
        original_add_shots(self, name, load_df)

    monkeypatch.setattr(IncrementalFeatures, "add_shots", spy_add_shots)
    assert_same_rows(
        load_features(shots_df, str(tmp_path / "job")).drop("first_load"),
        match_features(shots_df),
    )
    assert scan_counts == [10, 10]


@pytest.mark.parametrize(
    "view",
    [
        lambda df: df,
        lambda df: df.union(df),
        lambda df: df.distinct(),
        lambda df: df.withColumn(
            "received_at",
            df["received_at"] + (YEAR_END_TIMESTAMPS[1] - YEAR_END_TIMESTAMPS[0]),
        ),
        lambda df: df.limit(100),
        lambda df: df.limit(0),
    ],
)
def test_file_pruning_preserves_all_rows_in_each_load(spark, tmp_path, view):
    multi_year_rows = [
        make_shot(None, None, None, None, shot_id=None, received_at=timestamp)
        for timestamp in YEAR_END_TIMESTAMPS
    ] * 2
    shots_df = view(
        make_shot_log(
            spark,
            tmp_path / "log",
            multi_year_rows,
            [],
            [make_shot(1, 0, "A", "B", received_at=YEAR_END_TIMESTAMPS[1])],
        )
    )
    file_index = ShotLogFileIndex(shots_df)
    for name, load_df in yearly_loads(shots_df):
        assert_same_rows(file_index.pruned(name, load_df), load_df)
        assert file_index.pruned(name, shots_df.limit(0)).isEmpty()


def test_file_pruning_is_disabled_when_source_file_is_ambiguous(spark, tmp_path):
    rows = [make_shot(1, 0, "A", "B")]
    shots_df = make_shot_log(spark, tmp_path / "log", rows, rows).dropDuplicates(
        ["shot_id"]
    )
    [(name, load_df)] = yearly_loads(shots_df)
    assert ShotLogFileIndex(shots_df).pruned(name, load_df).sameSemantics(load_df)
