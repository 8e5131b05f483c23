"""Aggregate the shot log to matches, and unpivot matches into team timelines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchform.functions.football import points
from matchform.functions.numbers import sum_ignoring_missing
from matchform.functions.sql import (
    is_one_of,
    literal,
    to_aliased_columns,
    to_column_map,
    require_columns,
    explode_rows,
)
from matchform.vocabulary import (
    AWAY_SIDE,
    HEADER_COLUMNS,
    HOME_SIDE,
    ON_TARGET_RESULTS,
    SHOT_COLUMNS,
    SIDES,
)

SHOT_MEASURES = ("shots", "shot_xg_sum", "shots_on_target")

# Whether a match has the date and teams required to include it in a timeline.
HAS_DATE_AND_TEAMS = (
    "(date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL)"
)

# Whether a shot row belongs to the home or the away side.
HAS_SIDE = is_one_of("h_a", SIDES)

# Unpivots `home_team` and `away_team` into two rows of `is_home` and `team`.
BOTH_TEAMS = explode_rows(
    [
        {"is_home": "true", "team": "home_team"},
        {"is_home": "false", "team": "away_team"},
    ]
)

_TOTALS = (
    *[f"{measure}_{side}" for measure in SHOT_MEASURES for side in SIDES],
    "shot_rows",
)


def side_totals(
    shots: DataFrame, on_target_results: Sequence[str] = ON_TARGET_RESULTS
) -> DataFrame:
    """Aggregate shots, expected goals and shots on target by match and `h_a`."""
    valid_shots = shots.filter("match_id IS NOT NULL AND h_a IS NOT NULL")
    return valid_shots.groupBy("match_id", "h_a").agg(
        *to_aliased_columns(_shot_measures("true", on_target_results))
    )


def side_pivot(shots: DataFrame) -> DataFrame:
    """Pivot home and away totals into one row for each match that has a shot row for either side."""
    return (
        shots.filter(f"match_id IS NOT NULL AND {HAS_SIDE}")
        .groupBy("match_id")
        .agg(*to_aliased_columns(_totals_by_side()))
    )


def header_candidate(value: str) -> str:
    """Wrap a header value in a sortable struct, so that `min` picks the earliest date, then the smallest value."""
    return f"if({value} IS NULL, NULL, struct(date IS NULL AS undated, date, {value} AS value))"


def match_headers(
    shots: DataFrame, columns: Sequence[str] = HEADER_COLUMNS
) -> DataFrame:
    """Return the earliest-dated non-null value of each column per match."""
    headers = (
        shots.filter("match_id IS NOT NULL")
        .select(*dict.fromkeys(["match_id", "date", *columns]))
        .distinct()
    )
    return headers.groupBy("match_id").agg(
        *to_aliased_columns(
            {name: f"min({header_candidate(name)}).value" for name in columns}
        )
    )


def roll_up_shots(
    shots: DataFrame, extra_headers: Sequence[str] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate shots to one row per match (and `by`) that can be merged with later rollups.

    Header columns hold the minimum `header_candidate` struct, and `shot_rows` counts the rows. Supports streaming.
    """
    require_columns(shots, [*SHOT_COLUMNS, *extra_headers], "shot log")
    valid_shots = shots.filter("match_id IS NOT NULL")
    candidates = {
        name: header_candidate(name) for name in [*HEADER_COLUMNS, *extra_headers]
    }
    total_aggs = _totals_by_side() | {"shot_rows": "count(*)"}
    if shots.isStreaming:
        header_aggs = {
            name: f"min({candidate})" for name, candidate in candidates.items()
        }
        return valid_shots.groupBy("match_id", *by).agg(
            *to_aliased_columns(header_aggs | total_aggs)
        )
    # `min` over structs needs a sort, so first pre-aggregate the many shots sharing a header with a hash aggregate.
    partial_totals = valid_shots.groupBy("match_id", *by, *candidates).agg(
        *to_aliased_columns(total_aggs)
    )
    # The filter is always true. Without it, Spark drops the pre-aggregation in header-only queries and sorts all shots.
    return merge_rollups(
        partial_totals.filter("shot_rows > 0").withColumns(to_column_map(candidates)),
        by,
    )


def merge_rollups(rollups: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial rollups into one row per match (and `by`)."""
    keys = ["match_id", *by]
    aggs = {
        c: f"sum({c})" if c in _TOTALS else f"min({c})"
        for c in rollups.columns
        if c not in keys
    }
    return rollups.groupBy(*keys).agg(*to_aliased_columns(aggs))


def finalize_rollups(rollups: DataFrame) -> DataFrame:
    """Extract header values from their candidate structs. Missing scores become 0; dates and teams stay null."""
    header_exprs = {
        name: f"{name}.value"
        for name in rollups.columns
        if name not in ("match_id", *_TOTALS)
    }
    score_exprs = {
        name: f"coalesce({name}.value, 0)" for name in ("home_goals", "away_goals")
    }
    return rollups.withColumns(to_column_map(header_exprs | score_exprs))


def valid_matches_from_rollups(rollups: DataFrame) -> DataFrame:
    """Convert rollups to a match table, keeping only matches with a date and both teams."""
    return finalize_rollups(rollups).filter(HAS_DATE_AND_TEAMS).drop("shot_rows")


def match_table(shots: DataFrame, extra_headers: Sequence[str] = ()) -> DataFrame:
    """Build one wide row per match that has a date and both teams: header, score and both sides' shot totals."""
    return valid_matches_from_rollups(roll_up_shots(shots, extra_headers))


def team_timeline(matches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot each match into one row per team, passing the `keep` columns through to both rows."""
    side_rows = [
        _team_side_columns("home", "away", HOME_SIDE),
        _team_side_columns("away", "home", AWAY_SIDE),
    ]
    return matches.selectExpr("match_id", explode_rows(side_rows), *keep)


def _team_side_columns(
    team_prefix: str, opponent_prefix: str, side: str
) -> dict[str, str]:
    return {
        "is_home": literal(side == HOME_SIDE),
        "date": "date",
        "team": f"{team_prefix}_team",
        "opponent": f"{opponent_prefix}_team",
        "shots": f"shots_{side}",
        "xg": f"shot_xg_sum_{side}",
        "sot": f"shots_on_target_{side}",
        "goals_for": f"{team_prefix}_goals",
        "goals_against": f"{opponent_prefix}_goals",
        "points": points(f"{team_prefix}_goals", f"{opponent_prefix}_goals"),
    }


def _shot_measures(
    condition: str, on_target_results: Sequence[str] = ON_TARGET_RESULTS
) -> dict[str, str]:
    """Build aggregates over rows matching `condition`. Rows with a null result count toward xG but not shots."""
    return {
        "shots": f"count_if({condition} AND result IS NOT NULL)",
        "shot_xg_sum": sum_ignoring_missing(f"if({condition}, xg, NULL)"),
        "shots_on_target": f"count_if({condition} AND {is_one_of('result', on_target_results)})",
    }


def _totals_by_side() -> dict[str, str]:
    measures = {side: _shot_measures(f"h_a = '{side}'") for side in SIDES}
    return {
        f"{name}_{side}": measures[side][name]
        for name in SHOT_MEASURES
        for side in SIDES
    }
