"""End-of-season projections and simulations from current standings and forecasts for the remaining fixtures."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from matchform.features.fixtures import current_fixtures
from matchform.features.matches import BOTH_TEAMS, team_timeline
from matchform.functions.numbers import sum_terms
from matchform.functions.probabilities import HAS_VALID_PROBABILITIES
from matchform.functions.sql import aliased, literal, to_aliased_columns, over
from matchform.functions.times import season_year
from matchform.operators.running import latest_per_key
from matchform.operators.skew import skew_join
from matchform.session import get_parallelism
from matchform.vocabulary import PROBABILITY_COLUMNS
from matchform.workspace import materialize, materialize_with_count

TEAM_KEY = ("competition", "team")

_TIE_BREAKS = [
    ("goal_difference", "descending"),
    ("goals_for", "descending"),
    ("team", "ascending"),
]
_RUNS_PER_BLOCK = 1000
_DRAWS_PER_TASK = 200_000_000
_PLACINGS_PER_TASK = 20_000_000


@dataclass(frozen=True)
class SeasonOutlook:
    """A point-in-time season snapshot: the `played` matches and the remaining `fixtures` with their probabilities."""

    played: DataFrame
    fixtures: DataFrame

    @classmethod
    def at(
        cls,
        cutoff: datetime,
        matches: DataFrame,
        notices: DataFrame,
        forecasts: DataFrame,
    ) -> "SeasonOutlook":
        """Build a snapshot of the July-to-June season as of `cutoff`. `matches` must have a `competition` column.

        A match not played before the cutoff is a fixture if its latest notice schedules it in the season. It uses
        its latest valid forecast before the cutoff, normalized to sum to 1, or falls back to uniform probabilities.
        """
        cutoff_expr = literal(cutoff)
        prob_sum = sum_terms(PROBABILITY_COLUMNS)
        in_season = f"{season_year('date')} = {season_year(cutoff_expr)}"
        played = materialize(
            matches.filter(f"{in_season} AND date < {cutoff_expr}"), "played"
        )
        valid_forecasts = forecasts.filter(
            f"{HAS_VALID_PROBABILITIES} AND {prob_sum} > 0 AND scored_at < {cutoff_expr}"
        )
        latest_forecasts = latest_per_key(
            valid_forecasts, ["match_id"], ["scored_at", "forecast_id"]
        )
        probabilities = {
            name: f"coalesce({name} / {prob_sum}, 1 / {len(PROBABILITY_COLUMNS)})"
            for name in PROBABILITY_COLUMNS
        }
        fixtures = (
            current_fixtures(notices, keep=["competition"])
            .filter(f"{in_season} AND competition IS NOT NULL")
            .join(played, "match_id", "left_anti")
            .join(
                latest_forecasts.select("match_id", *PROBABILITY_COLUMNS),
                "match_id",
                "left",
            )
            .selectExpr(
                "match_id",
                "competition",
                "home_team",
                "away_team",
                *aliased(probabilities),
            )
        )
        return cls(
            played.filter("competition IS NOT NULL"), materialize(fixtures, "fixtures")
        )

    def projection(self) -> DataFrame:
        """Return matches played and remaining, current points and expected final points per competition and team."""
        return self._tables().drop("goal_difference", "goals_for")

    def simulation(self, runs: int = 10_000, seed: int = 42) -> DataFrame:
        """Simulate each team's `probability` of every final `place` (including zeros) and its overall `mean_points`.

        Ties on points are broken by current goal difference, goals scored, then name. A fixture's outcomes depend
        only on its ID and the seed, so both teams get the same result even in different tasks. Points are
        pre-aggregated before the shuffle, and teams are ranked per competition and block of runs.
        """
        if runs < 1:
            raise ValueError(f"A simulation needs at least one run, not {runs}")
        standings, num_teams = materialize_with_count(self._tables(), "tables")
        keys = ("competition", "first_run")
        num_tasks = get_parallelism(
            standings.sparkSession, num_teams * runs // _PLACINGS_PER_TASK
        )
        baselines = standings.selectExpr(
            "*", f"explode(sequence(0L, {runs - 1}, {_RUNS_PER_BLOCK})) AS first_run"
        )
        baselines = baselines.selectExpr(
            "*", f"least({runs} - first_run, {_RUNS_PER_BLOCK}) AS runs"
        )
        simulated_points = _simulate_points(self._sides(), runs, seed)
        blocks = (
            baselines.repartition(num_tasks, *keys)
            .groupBy(*keys)
            .cogroup(simulated_points.repartition(num_tasks, *keys).groupBy(*keys))
        )

        def rank_teams(teams: pa.Table, simulated: pa.Table) -> pa.Table:
            teams = teams.sort_by(_TIE_BREAKS)
            points = (
                teams["points"]
                .to_numpy()[:, None]
                .repeat(teams["runs"][0].as_py(), axis=1)
            )
            added_points = (
                pc.list_flatten(simulated["points"])
                .to_numpy()
                .reshape(-1, points.shape[1])
            )
            np.add.at(
                points,
                pc.index_in(simulated["team"], teams["team"]).to_numpy(),
                added_points,
            )
            rankings = np.argsort(-points, axis=0, kind="stable")
            team_place_ids = (
                rankings * len(teams) + np.arange(len(teams))[:, None]
            ).ravel()
            unique_ids, inverse, counts = np.unique(
                team_place_ids, return_inverse=True, return_counts=True
            )
            point_totals = np.bincount(
                inverse, np.take_along_axis(points, rankings, axis=0).ravel()
            )
            key_columns = {
                name: teams[name].take(unique_ids // len(teams)) for name in TEAM_KEY
            }
            return pa.table(
                key_columns
                | {
                    "place": unique_ids % len(teams) + 1,
                    "runs": counts,
                    "points": point_totals,
                }
            )

        place_counts = blocks.applyInArrow(
            rank_teams,
            "competition string, team string, place long, runs long, points double",
        )
        zero_counts = skew_join(
            standings, standings.groupBy("competition").count(), ["competition"]
        ).selectExpr(
            *TEAM_KEY,
            "explode(sequence(1, count)) AS place",
            "0L AS runs",
            "0D AS points",
        )
        summary_exprs = {
            "probability": f"runs / {runs}",
            "mean_points": f"sum(points) {over(TEAM_KEY)} / {runs}",
        }
        return (
            place_counts.unionByName(zero_counts)
            .groupBy(*TEAM_KEY, "place")
            .agg(*to_aliased_columns({"runs": "sum(runs)", "points": "sum(points)"}))
            .selectExpr(*TEAM_KEY, "int(place) AS place", *aliased(summary_exprs))
        )

    def _sides(self) -> DataFrame:
        return self.fixtures.selectExpr(
            "match_id", "competition", *PROBABILITY_COLUMNS, BOTH_TEAMS
        )

    def _tables(self) -> DataFrame:
        expected_points = "3 * if(is_home, prob_home, prob_away) + prob_draw"
        agg_exprs = {
            "played": "count(points)",
            "points": "coalesce(sum(points), 0)",
            "remaining": "count(prob_draw)",
            "projected_points": f"coalesce(sum(points), 0) + coalesce(sum({expected_points}), 0)",
            "goal_difference": "coalesce(sum(goals_for - goals_against), 0)",
            "goals_for": "coalesce(sum(goals_for), 0)",
        }
        team_matches = team_timeline(self.played, keep=["competition"]).unionByName(
            self._sides(), allowMissingColumns=True
        )
        return team_matches.groupBy(*TEAM_KEY).agg(*to_aliased_columns(agg_exprs))


def _simulate_points(team_fixtures: DataFrame, runs: int, seed: int) -> DataFrame:
    """Simulate each team's `points` per run, in blocks. A team that spans partitions yields several partial sums."""

    def sample_points(row: dict) -> np.ndarray:
        samples = np.random.default_rng([seed, row["match_id"] % 2**64]).random(runs)
        outcomes = (samples >= row["prob_away"]).astype(np.intp) + (
            samples >= row["prob_away"] + row["prob_draw"]
        )
        return np.int32([0, 1, 3] if row["is_home"] else [3, 1, 0]).take(outcomes)

    def simulate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_starts = np.arange(0, runs, _RUNS_PER_BLOCK)
        rows = (row for batch in batches for row in batch.to_pylist())
        for key, team_rows in groupby(rows, itemgetter(*TEAM_KEY)):
            points = pa.ListArray.from_arrays(
                np.int32([*block_starts, runs]), sum(map(sample_points, team_rows))
            )
            key_columns = {
                name: pa.repeat(value, len(block_starts))
                for name, value in zip(TEAM_KEY, key)
            }
            yield pa.record_batch(
                key_columns | {"first_run": block_starts, "points": points}
            )

    num_tasks = get_parallelism(
        team_fixtures.sparkSession, team_fixtures.count() * runs // _DRAWS_PER_TASK
    )
    by_team = team_fixtures.repartitionByRange(
        num_tasks, *TEAM_KEY, "match_id"
    ).sortWithinPartitions(*TEAM_KEY)
    return by_team.mapInArrow(
        simulate_partition,
        "competition string, team string, first_run long, points array<int>",
    )
