"""Squad availability: a team's rolling xG split between active and absent players."""

from pyspark.sql import DataFrame

from matchform.features.matches import HAS_SIDE, team_timeline
from matchform.functions.numbers import sum_if, sum_ignoring_missing
from matchform.functions.sql import aliased, to_aliased_columns
from matchform.operators.running import add_row_numbers
from matchform.operators.skew import build_hot_key_filter, skew_join
from matchform.session import estimate_tasks_for_rows
from matchform.vocabulary import FORM_WINDOW, HOME_SIDE
from matchform.workspace import materialize

_SIDE_KEY = ("match_id", "is_home")
_WINDOWS_PER_BUCKET = 8

# Estimated appearances per player in one window. They share one entry in a task's aggregation hash table.
_APPEARANCES_PER_PLAYER = 5


def squad_availability(
    shots: DataFrame,
    matches: DataFrame,
    window: int = FORM_WINDOW,
    active_window: int = 5,
) -> DataFrame:
    """Split each side's rolling xG between active and absent players. `matches` should be materialized.

    A player with a shot in the team's previous `window` matches is active if they shot in the last `active_window`
    of them, and absent otherwise. Both means are per match in the window, and null for a team's first match.
    """
    if not 1 <= active_window <= window:
        raise ValueError(
            f"The recent matches must number from 1 to {window}, not {active_window}"
        )
    timeline = team_timeline(matches).select(*_SIDE_KEY, "team", "date")
    numbered = add_row_numbers(
        timeline, ["team"], ["date", "is_home DESC", "match_id"], "match_no"
    )
    sides = materialize(numbered.drop("date"), "numbered-sides")
    player_shots = shots.filter(
        f"player_id IS NOT NULL AND match_id IS NOT NULL AND {HAS_SIDE}"
    )
    player_shots = player_shots.selectExpr(
        "match_id", f"h_a = '{HOME_SIDE}' AS is_home", "player_id", "xg"
    )
    player_totals = (
        skew_join(
            player_shots,
            sides,
            _SIDE_KEY,
            tasks=estimate_tasks_for_rows(shots.sparkSession, shots.count()),
        )
        .groupBy(*_SIDE_KEY, "team", "match_no", "player_id")
        .agg(*to_aliased_columns({"xg": sum_ignoring_missing("xg")}))
    )
    appearances = materialize(player_totals.drop(*_SIDE_KEY), "appearances")

    status_filters = {
        "active": f"idle <= {active_window}",
        "absent": f"idle > {active_window}",
    }
    count_aggs = {
        f"{status}_players": f"count_if({condition})"
        for status, condition in status_filters.items()
    }
    xg_aggs = {
        f"{status}_roll_xg": sum_if(condition, "xg")
        for status, condition in status_filters.items()
    }
    squads = (
        _trailing_players(appearances, window)
        .groupBy("team", "match_no")
        .agg(*to_aliased_columns(count_aggs | xg_aggs))
    )
    output_exprs = {name: f"coalesce({name}, 0)" for name in count_aggs}
    output_exprs |= {
        name: f"try_divide(coalesce({name}, 0), least(match_no - 1, {window}))"
        for name in xg_aggs
    }
    return sides.join(squads, ["team", "match_no"], "left").selectExpr(
        *_SIDE_KEY, "team", *aliased(output_exprs)
    )


def _trailing_players(appearances: DataFrame, window: int) -> DataFrame:
    """Compute `xg` and matches since the last shot, per team, match number and player in the preceding window.

    A team's matches are split into range buckets. Each appearance is shuffled to the one or two buckets it affects,
    and only then exploded into a row per later match. Skewed buckets are also salted by player.
    """
    bucket_size = _WINDOWS_PER_BUCKET * window
    first = "(match_no + 1)"
    last = f"(match_no + {window})"
    bucketed = appearances.selectExpr(
        "*",
        f"explode(sequence({first} DIV {bucket_size}, {last} DIV {bucket_size})) AS stretch",
    )
    is_hot_key = build_hot_key_filter(bucketed, ["team", "stretch"])
    keys = ["team", "stretch"]
    if is_hot_key is not None:
        bucketed = bucketed.selectExpr("*", f"if({is_hot_key}, player_id, 0) AS salt")
        keys = [*keys, "salt"]
    match_range = f"sequence(greatest({first}, stretch * {bucket_size}), least({last}, (stretch + 1) * {bucket_size} - 1))"
    estimated_groups = appearances.count() * max(1, window // _APPEARANCES_PER_PLAYER)
    return (
        bucketed.repartition(
            estimate_tasks_for_rows(appearances.sparkSession, estimated_groups), *keys
        )
        .selectExpr("*", f"explode({match_range}) AS later_no")
        .groupBy(*keys, "later_no", "player_id")
        .agg(*to_aliased_columns({"xg": "sum(xg)", "idle": "later_no - max(match_no)"}))
        .withColumnRenamed("later_no", "match_no")
    )
