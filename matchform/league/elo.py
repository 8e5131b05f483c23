"""Elo ratings with monthly updates.

Months are processed sequentially, each as one message-passing shuffle: every team sends its rating to that month's
opponents and computes its update from the ratings it receives. A team with very many opponents (a hot key) is
salted by opponent. Only then does a month need extra shuffles, to combine the partial aggregates.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from matchform.functions.sql import call, literal, to_aliased_columns, over
from matchform.functions.times import month_start
from matchform.operators.skew import build_hot_key_filter
from matchform.session import estimate_tasks_for_table
from matchform.workspace import materialize, materialize_with_metrics

START_RATING = 1500.0
# A lead of this many points makes a win ten times as likely as a loss.
RATING_SCALE = 400.0

# Materialize the ratings after this many months to truncate their lineage.
_MONTHS_PER_STAGE = 4
_HISTORY_TYPE = "array<struct<month_start date, matches bigint, rating_before double, rating_after double>>"


def monthly_elo_ratings(timeline: DataFrame, k_factor: float = 60.0) -> DataFrame:
    """Compute each team's rating before and after every month in which it plays.

    All matches in a month use the start-of-month ratings. Each rating then changes by `k_factor` times the team's
    mean of actual minus expected score. The timeline should come from a materialized match table.
    """
    games = timeline.filter("team <> opponent")
    hot_key_filter = build_hot_key_filter(games, ["team"])
    keys = ["team"] if hot_key_filter is None else ["team", "part"]
    schedule, months = _store_schedule(games, keys, hot_key_filter)
    ratings = (
        schedule.select(*keys)
        .distinct()
        .selectExpr("*", f"{literal(START_RATING)} AS rating")
    )
    stages = []
    for offset in range(0, max(len(months), 1), _MONTHS_PER_STAGE):
        ratings = ratings.selectExpr(
            *keys, "rating", f"cast(array() AS {_HISTORY_TYPE}) AS history"
        )
        for month in months[offset : offset + _MONTHS_PER_STAGE]:
            ratings = _update_monthly_ratings(
                ratings, schedule.filter(f"month = DATE '{month}'"), keys, k_factor
            )
        ratings = materialize(ratings, "elo")
        stages.append(ratings)
    history = reduce(DataFrame.union, stages).selectExpr("team", "inline(history)")
    return history if hot_key_filter is None else history.distinct()


def _store_schedule(
    games: DataFrame, keys: list[str], hot_key_filter: str | None
) -> tuple[DataFrame, list[date]]:
    """Materialize each team's monthly `opponents` and their scores against it. Also return the sorted months."""
    salt_expr = f"if({hot_key_filter or 'false'}, pmod(hash(opponent), {estimate_tasks_for_table(games)}), 0) AS part"
    agg_exprs = {
        "meetings": "count(*)",
        "score": "sum((signum(goals_for - goals_against) + 1) / 2)",
    }
    schedule = (
        games.groupBy(
            *to_aliased_columns({"month": month_start("date")}), "team", "opponent"
        )
        .agg(*to_aliased_columns(agg_exprs))
        .selectExpr("*", salt_expr)
        .selectExpr(
            "month",
            "opponent AS team",
            "team AS opponent",
            f"{call('struct', [*keys, *agg_exprs])} AS address",
        )
        .selectExpr("*", salt_expr)
        .groupBy(*keys, "month")
        .agg(*to_aliased_columns({"opponents": "collect_list(address)"}))
    )
    # Sort so that reading one month skips the Parquet pages of other months.
    sorted_schedule = schedule.sortWithinPartitions("month")
    materialized, metrics = materialize_with_metrics(
        sorted_schedule, "elo-schedule", {"months": "collect_set(month)"}
    )
    return materialized, sorted(metrics["months"])


def _update_monthly_ratings(
    ratings: DataFrame, schedule: DataFrame, keys: list[str], k_factor: float
) -> DataFrame:
    """Apply one month's rating updates and append a `history` entry for each team that played."""
    # The extra null address is a self-message that carries the team's own rating through the shuffle.
    messages = ratings.join(schedule, keys, "left").selectExpr(
        "*", "explode_outer(opponents || array(NULL)) AS address"
    )
    agg_exprs = {
        "rating": "max(rating) FILTER (WHERE address IS NULL)",
        "history": "first(history) FILTER (WHERE address IS NULL)",
        "month": "max(month)",
        "games": "collect_list(struct(rating, address.meetings, address.score)) FILTER (WHERE address IS NOT NULL)",
        "matches": "sum(address.meetings)",
    }
    expected_score = (
        f"game.meetings / (1 + pow(10, (game.rating - rating) / {RATING_SCALE}))"
    )
    score_residual = (
        f"aggregate(games, 0D, (total, game) -> total + game.score - {expected_score})"
    )
    team_window = over(["team"])
    history_entry = "struct(month AS month_start, matches, rating AS rating_before, rating + change AS rating_after)"
    return (
        messages.groupBy(
            *to_aliased_columns(
                {key: f"coalesce(address.{key}, {key})" for key in keys}
            )
        )
        .agg(*to_aliased_columns(agg_exprs))
        .selectExpr(
            *keys,
            "rating",
            "history",
            f"max(month) {team_window} AS month",
            f"sum(matches) {team_window} AS matches",
            f"{literal(float(k_factor))} * sum({score_residual}) {team_window} / sum(matches) {team_window} AS change",
        )
        .selectExpr(
            *keys,
            "rating + coalesce(change, 0) AS rating",
            f"if(matches IS NULL, history, array_append(history, {history_entry})) AS history",
        )
    )
