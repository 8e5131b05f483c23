"""Incremental updates to form and feature tables, recomputing only the rows affected by new shots.

Every step commits under the batch ID and derives its input from stored state, so updates are idempotent and a
batch interrupted at any point can be retried.
"""

from pyspark.sql import DataFrame, SparkSession

from matchform.features.form import current_team_form, team_form
from matchform.features.matches import (
    merge_rollups,
    valid_matches_from_rollups,
    roll_up_shots,
    team_timeline,
)
from matchform.features.table import (
    BOTH_HAVE_HISTORY,
    FEATURE_TABLE_COLUMNS,
    pivot_form_by_side,
)
from matchform.functions.sql import to_aliased_columns
from matchform.operators.running import top_n_per_key, latest_per_key
from matchform.operators.skew import skew_join
from matchform.sources.commits import KeyedTable
from matchform.vocabulary import FORM_WINDOW
from matchform.workspace import materialize, temporary_scratch


class MatchRollupTable(KeyedTable):
    """The stored rollup of all shots ingested so far, one row per match."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["match_id"], bucketed=True)

    def add_shots(self, batch_id: str, shots: DataFrame) -> None:
        """Merge new shots into their match rollups. The batch is read once, and earlier shots are never reread."""
        if not self.is_started():
            self.upsert(batch_id, roll_up_shots(shots))
        elif not self.has(batch_id):
            with temporary_scratch(self.spark):
                updates = materialize(roll_up_shots(shots), "arrived-matches")
                self.upsert(
                    batch_id,
                    merge_rollups(
                        self.read(keys_in=updates.select("match_id")).unionByName(
                            updates
                        )
                    ),
                )


class TeamTimeline(KeyedTable):
    """One row per match and side, bucketed by team so that a batch reads only its own teams' buckets."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, ["team", "date", "match_id", "is_home"], bucketed=True
        )

    def follow(self, batch_id: str, matches: MatchRollupTable) -> None:
        """Apply the rollup table's latest batch, deleting stale rows for matches whose date or team changed."""
        if not self.has(batch_id):
            changed = (
                matches.written_by(batch_id) if self.is_started() else matches.read()
            )
            new, old = (
                team_timeline(valid_matches_from_rollups(df))
                for df in (changed, matches.replaced_by(batch_id))
            )
            versions = new.selectExpr("*", "true AS is_current").unionByName(
                old.selectExpr("*", "false AS is_current")
            )
            self.upsert(
                batch_id,
                latest_per_key(versions, self.keys, ["is_current"]),
                delete_where="NOT is_current",
            )

    def teams_touched_by(self, batch_id: str) -> DataFrame:
        """Return each current or former `team` of a changed match, with its earliest affected date as `since`."""
        return (
            self.keys_changed_by(batch_id)
            .groupBy("team")
            .agg(*to_aliased_columns({"since": "min(date)"}))
        )

    def of_teams(self, teams: DataFrame) -> DataFrame:
        """Read the full timeline of each `team` in `teams`."""
        return self.read(keys_in=teams.select("team")).drop("is_current")


class IncrementalFeatures:
    """Maintains `matches`, `timeline`, `form` and `features` in one directory, consistent with a full rebuild."""

    def __init__(self, spark: SparkSession, base_path: str, window: int = FORM_WINDOW):
        self.matches = MatchRollupTable(spark, f"{base_path}/matches")
        self.timeline = TeamTimeline(spark, f"{base_path}/timeline")
        self.form = KeyedTable(
            spark, f"{base_path}/form", ["match_id", "is_home"], bucketed=True
        )
        self.features = KeyedTable(spark, f"{base_path}/features", ["match_id"])
        self._window = window

    def add_shots(self, batch_id: str, shots: DataFrame) -> None:
        """Merge a batch of shots, then recompute the affected matches and their teams' subsequent matches."""
        self.matches.add_shots(batch_id, shots)
        self.timeline.follow(batch_id, self.matches)
        if not self.form.has(batch_id):
            with temporary_scratch(self.form.spark):
                form = team_form(
                    self._histories(batch_id),
                    self._window,
                    keep=["date", "goals_for AS goals", "since"],
                )
                self.form.upsert(batch_id, form.filter("date >= since").drop("since"))
        both_sides = self.form.read(
            keys_in=self.form.written_by(batch_id).select("match_id")
        )
        updates = pivot_form_by_side(
            both_sides, keep=["date", "team", "goals"]
        ).withColumnRenamed("home_date", "date")
        self.features.upsert(
            batch_id,
            updates.selectExpr(*FEATURE_TABLE_COLUMNS),
            delete_where=f"NOT {BOTH_HAVE_HISTORY}",
        )

    def _histories(self, batch_id: str) -> DataFrame:
        """Return the affected teams' matches from `since` onward, plus the preceding lookback window per venue."""
        affected_teams = materialize(
            self.timeline.teams_touched_by(batch_id), "touched-teams"
        )
        timeline = skew_join(
            self.timeline.of_teams(affected_teams), affected_teams, ["team"]
        )
        latest_first = ["date DESC", "match_id DESC"]
        lookback = top_n_per_key(
            timeline.filter("date < since"),
            ["team", "is_home"],
            latest_first,
            self._window,
            "_age",
        )
        return materialize(
            timeline.filter("date >= since").unionByName(lookback.drop("_age")),
            "touched-histories",
        )


class IncrementalTeamForm:
    """Maintains `matches`, `timeline` and `teams` in one directory; `teams` holds each team's current form."""

    def __init__(self, spark: SparkSession, base_path: str, window: int = FORM_WINDOW):
        self.matches = MatchRollupTable(spark, f"{base_path}/matches")
        self.timeline = TeamTimeline(spark, f"{base_path}/timeline")
        self.teams = KeyedTable(spark, f"{base_path}/teams", ["team"])
        self._window = window

    def add_shots(self, batch_id: str, shots: DataFrame) -> None:
        """Merge a batch of shots and recompute the affected teams' form, deleting teams with no matches left."""
        self.matches.add_shots(batch_id, shots)
        self.timeline.follow(batch_id, self.matches)
        with temporary_scratch(self.teams.spark):
            affected = materialize(
                self.timeline.teams_touched_by(batch_id).select("team"), "touched-teams"
            )
            updates = affected.join(
                current_team_form(self.timeline.of_teams(affected), self._window),
                "team",
                "left",
            )
            self.teams.upsert(batch_id, updates, delete_where="matches IS NULL")
