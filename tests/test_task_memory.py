"""Test that shot-level stages scale their task count with row count, regardless of the session's shuffle partitions."""

import pytest

from matchform.plans import features, league
from matchform.session import (
    ROWS_PER_TASK_SETTING,
    session_defaults,
    get_shuffle_partitions,
)
from matchform.sources.tables import read_table
from tests.comparing import assert_same_rows


@pytest.fixture
def widely_dealt(spark, splitting, awkward_dir, monkeypatch):
    """Check that a low rows-per-task limit preserves results, and return the first key of each scaled-up shuffle."""
    shots_df = read_table(spark, awkward_dir, "shot_log")
    partition_keys = []
    original_repartition = type(shots_df).repartition

    def repartition_spy(df, num_partitions, *cols):
        if num_partitions > get_shuffle_partitions(spark):
            partition_keys.append(cols[0])
        return original_repartition(df, num_partitions, *cols)

    def run(query):
        expected = query(spark, awkward_dir).toArrow()
        monkeypatch.setattr(type(shots_df), "repartition", repartition_spy)
        with session_defaults(
            spark, {ROWS_PER_TASK_SETTING: str(shots_df.count() // 10)}
        ):
            assert_same_rows(query(spark, awkward_dir), expected, tolerance=1e-12)
        return partition_keys

    return run


def test_squad_availability_scales_partitions_with_row_count(widely_dealt):
    assert widely_dealt(features.squad_availability) == ["match_id", "team"]


def test_player_form_scales_partitions_with_row_count(widely_dealt):
    assert widely_dealt(features.player_form) == ["match_id", "player_id"]


def test_shots_are_aggregated_before_sort_when_selecting_only_match_metadata(
    spark, awkward_dir, capsys
):
    features.match_table(spark, awkward_dir).select("match_id", "date").explain()
    assert "HashAggregate" in capsys.readouterr().out.rpartition("Sort ")[2]


def test_expected_points_scales_partitions_with_row_count(widely_dealt):
    assert widely_dealt(league.expected_points) == ["match_id"]
