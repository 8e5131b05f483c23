"""Data quality checks for the shot log."""

from pyspark.sql import DataFrame

from matchform.features.matches import (
    HAS_SIDE,
    header_candidate,
    match_table,
    team_timeline,
)
from matchform.functions.names import normalized_name_key
from matchform.functions.numbers import nan_to_null, sum_if
from matchform.functions.sql import (
    aliased,
    is_one_of,
    literal,
    to_aliased_columns,
    explode_rows,
    struct,
)
from matchform.operators.skew import skew_join
from matchform.vocabulary import (
    GOAL,
    HEADER_COLUMNS,
    HOME_SIDE,
    OFF_TARGET_RESULTS,
    ON_TARGET_RESULTS,
    UNKNOWN,
)
from matchform.workspace import materialize

# Row-level assumptions of the feature job. Each predicate is true when a row violates the rule.
ROW_RULES = {
    "null_match_id": "match_id IS NULL",
    "null_date": "date IS NULL",
    "null_team": "home_team IS NULL OR away_team IS NULL",
    "null_goals": "home_goals IS NULL OR away_goals IS NULL",
    "null_side": "h_a IS NULL",
    "unknown_side": f"NOT {HAS_SIDE}",
    "null_result": "result IS NULL",
    "unknown_result": f"NOT {is_one_of('result', ON_TARGET_RESULTS + OFF_TARGET_RESULTS)}",
    "missing_xg": f"{nan_to_null('xg')} IS NULL",
    "xg_out_of_range": f"{nan_to_null('xg')} NOT BETWEEN 0 AND 1",
    "same_team": "home_team = away_team",
}

# HyperLogLog sketches with 2**14 buckets estimate distinct counts with about 0.8% relative error.
_SKETCH_BITS = 14


def quality_report(shots: DataFrame) -> DataFrame:
    """Count the rows that violate each of the feature job's data quality rules."""
    violation_counts = {name: f"count_if({rule})" for name, rule in ROW_RULES.items()}
    per_rule = shots.selectExpr(
        "count(*) AS total_rows", *aliased(violation_counts)
    ).selectExpr(
        explode_rows(
            {"rule_name": literal(name), "bad_rows": name} for name in violation_counts
        ),
        "total_rows",
    )
    # Count duplicates separately so the shuffle on shot_id carries only the ids.
    return per_rule.union(
        shots.selectExpr(
            "'repeated_shot_id'", "count(*) - count(DISTINCT shot_id)", "count(*)"
        )
    )


def header_conflicts(shots: DataFrame) -> DataFrame:
    """Find header columns with conflicting values within a match, and count the rows matching the chosen value."""

    def unpivot_column(name: str) -> dict[str, str]:
        # A shared struct type can hold any header column while preserving that column's sort order.
        value_struct = struct(
            {field: f"if({field == name}, {field}, NULL)" for field in HEADER_COLUMNS}
        )
        return {
            "column_name": literal(name),
            "value": f"if({name} IS NULL, NULL, {value_struct})",
        }

    agreeing_rows = f"min_by(count, {header_candidate('value')})"
    null_rows = sum_if("value IS NULL", "count")
    agg_exprs = {
        "distinct_values": "count(value)",
        "agreeing_rows": agreeing_rows,
        "differing_rows": f"sum(count) - {agreeing_rows} - {null_rows}",
        "null_rows": null_rows,
    }
    return (
        shots.filter("match_id IS NOT NULL")
        .groupBy("match_id", *HEADER_COLUMNS)
        .count()
        .selectExpr(
            "match_id",
            "date",
            "count",
            explode_rows(map(unpivot_column, HEADER_COLUMNS)),
        )
        .groupBy("match_id", "column_name", "value")
        .agg(*to_aliased_columns({"date": "min(date)", "count": "sum(count)"}))
        .groupBy("match_id", "column_name")
        .agg(*to_aliased_columns(agg_exprs))
        .filter("distinct_values > 1")
    )


def score_reconciliation(shots: DataFrame) -> DataFrame:
    """Return the match sides whose recorded score differs from their count of goal rows, with the likely cause."""
    goal_counts = (
        shots.filter(f"result = '{GOAL}' AND {HAS_SIDE}")
        .groupBy("match_id", *to_aliased_columns({"is_home": f"h_a = '{HOME_SIDE}'"}))
        .agg(
            *to_aliased_columns(
                {"goal_rows": "count(*)", "goal_shots": "count(DISTINCT shot_id)"}
            )
        )
    )
    cause = """
        CASE WHEN goal_shots = goals_for THEN 'repeated_shots'
             WHEN goal_shots < goals_for THEN 'goals_without_shot'
             ELSE 'shots_without_goal' END"""
    return (
        team_timeline(match_table(shots))
        .select("match_id", "is_home", "team", "goals_for")
        .join(goal_counts, ["match_id", "is_home"], "left")
        .na.fill(0, ["goal_rows", "goal_shots"])
        .filter("goals_for <> goal_rows")
        .selectExpr("*", f"{cause} AS cause")
    )


def team_name_variants(shots: DataFrame) -> DataFrame:
    """Find spelling variants that split a team's history, and map each to the most frequent spelling."""
    name_counts = (
        shots.selectExpr("explode(array(home_team, away_team)) AS team")
        .dropna()
        .groupBy("team")
        .count()
    )
    names = materialize(
        name_counts.toDF("team", "uses").withColumn(
            "spelling_key", normalized_name_key("team")
        ),
        "team-names",
    )
    agg_exprs = {
        "main_name": "min_by(team, struct(-uses, team))",
        "spellings": "count(*)",
    }
    variants = (
        names.groupBy("spelling_key")
        .agg(*to_aliased_columns(agg_exprs))
        .filter("spellings > 1")
    )
    return skew_join(names, variants, ["spelling_key"]).drop("spelling_key")


def season_coverage(shots: DataFrame) -> DataFrame:
    """Estimate distinct shots, matches, teams and players per season, merging the HLL sketches for the total."""

    def build_sketch_expr(column: str) -> str:
        # Hash first, because HLL sketches ignore empty strings.
        return f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_SKETCH_BITS})"

    sketches = {
        "shots": build_sketch_expr("shot_id"),
        "matches": build_sketch_expr("match_id"),
        "teams": f"hll_union({build_sketch_expr('home_team')}, {build_sketch_expr('away_team')})",
        "players": build_sketch_expr("player_id"),
    }
    seasons = (
        shots.na.fill(UNKNOWN, ["season"])
        .groupBy("season")
        .agg(*to_aliased_columns({"shot_rows": "count(*)", **sketches}))
    )
    estimates = aliased({name: f"hll_sketch_estimate({name})" for name in sketches})
    merged_estimates = [
        f"hll_sketch_estimate(hll_union_agg({name}))" for name in sketches
    ]
    total = seasons.selectExpr(
        "true", "'all'", "coalesce(sum(shot_rows), 0)", *merged_estimates
    )
    return seasons.selectExpr(
        "false AS is_total", "season", "shot_rows", *estimates
    ).union(total)
