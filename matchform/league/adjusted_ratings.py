"""Attack and defence ratings in xG, adjusted for opponent strength and home advantage.

The ratings are a ridge regression with one attack and one defence (xG conceded) coefficient per team. Every match
contributes a row for each team, so the normal equations decouple into one system for attack + defence and one for
attack - defence:

    (matches + penalty) * value[team] +/- sum(meetings * value[opponent]) = target[team]

Both are solved together by preconditioned conjugate gradients, using the variant that needs one pass per iteration
(Chronopoulos and Gear, 1989). The vectors are held in a DataFrame with one row per team and system, where `sign`
identifies the system. Only the step sizes are collected to the driver.
"""

import math

from pyspark.sql import DataFrame

from matchform.features.matches import team_timeline
from matchform.functions.numbers import sum_if
from matchform.functions.sql import (
    case_when,
    literal,
    to_aliased_columns,
    to_column_map,
)
from matchform.operators.skew import skew_join
from matchform.workspace import materialize, materialize_with_metrics

_SIGNS = (1, -1)
_VECTORS = ("matches", "diagonal", "value", "residual", "direction", "image")


def opponent_adjusted_ratings(
    matches: DataFrame, penalty: float = 10.0, tolerance: float = 1e-4
) -> DataFrame:
    """Estimate each team's per-match xG for and against an average opponent, within `tolerance` of the optimum.

    `matches` should be a materialized match table.
    """
    if penalty <= 0:
        raise ValueError("The penalty must be positive, or the ratings are not unique")
    home_mean, away_mean = matches.selectExpr(
        "ifnull(avg(shot_xg_sum_h), 0)", "ifnull(avg(shot_xg_sum_a), 0)"
    ).first()
    pairings = materialize(
        _aggregate_pairings(matches, home_mean, away_mean), "pairings"
    )
    initial_state = dict.fromkeys(_VECTORS, "0D") | {
        "matches": "sum(meetings)",
        "diagonal": f"sum(meetings) + {literal(float(penalty))}",
        "residual": "sum(own_excess + sign * other_excess)",
    }
    state = (
        pairings.selectExpr("*", f"explode({literal(_SIGNS)}) AS sign")
        .groupBy("team", "sign")
        .agg(*to_aliased_columns(initial_state))
    )
    # Both matrices are diagonally dominant by `penalty`, so this residual threshold bounds every coefficient's error.
    solution = _solve(
        state,
        pairings.select("team", "opponent", "meetings"),
        largest_residual=tolerance * penalty,
    )
    mean = literal((home_mean + away_mean) / 2)
    ratings = {
        "adjusted_xg_for": f"{mean} + avg(value)",
        "adjusted_xg_against": f"{mean} + avg(sign * value)",
    }
    return solution.groupBy("team", "matches").agg(*to_aliased_columns(ratings))


def _aggregate_pairings(
    matches: DataFrame, home_mean: float, away_mean: float
) -> DataFrame:
    """Aggregate the match count and each side's xG above the home or away mean, per team and opponent."""
    home_excess = f"shot_xg_sum_h - {literal(home_mean)}"
    away_excess = f"shot_xg_sum_a - {literal(away_mean)}"
    agg_exprs = {
        "meetings": "count(*)",
        "own_excess": f"sum(if(is_home, {home_excess}, {away_excess}))",
        "other_excess": f"sum(if(is_home, {away_excess}, {home_excess}))",
    }
    timeline = team_timeline(matches, keep=["shot_xg_sum_h", "shot_xg_sum_a"])
    return timeline.groupBy("team", "opponent").agg(*to_aliased_columns(agg_exprs))


def _solve(state: DataFrame, pairings: DataFrame, largest_residual: float) -> DataFrame:
    norms = dict.fromkeys(_SIGNS, math.inf)
    alphas = dict.fromkeys(_SIGNS, 1.0)
    while True:
        state, metrics = _multiply(state, pairings)
        if not math.isfinite(metrics["largest_residual"]):
            raise ValueError("Teams cannot be rated from an infinite xG")
        if metrics["largest_residual"] <= largest_residual:
            return state
        beta_exprs = dict.fromkeys(_SIGNS, "0D")
        alpha_exprs = dict.fromkeys(_SIGNS, "0D")
        for sign in _SIGNS:
            norm = metrics[f"norm {sign}"]
            curvature = metrics[f"curvature {sign}"]
            # Skip updates to an exactly solved system while the other one converges.
            if norm > 1e-24:
                beta = norm / norms[sign]
                norms[sign], alphas[sign] = norm, norm / (
                    curvature - beta * norm / alphas[sign]
                )
                beta_exprs[sign], alpha_exprs[sign] = literal(beta), literal(
                    alphas[sign]
                )
        direction_update = {
            "direction": f"residual / diagonal + {case_when('sign', beta_exprs)} * direction",
            "image": f"product + {case_when('sign', beta_exprs)} * image",
        }
        solution_update = {
            "value": f"value + {case_when('sign', alpha_exprs)} * direction",
            "residual": f"residual - {case_when('sign', alpha_exprs)} * image",
        }
        state = state.withColumns(to_column_map(direction_update)).withColumns(
            to_column_map(solution_update)
        )


def _multiply(
    state: DataFrame, pairings: DataFrame
) -> tuple[DataFrame, dict[str, float]]:
    """Add `product` (matrix times preconditioned residual), materialize it and collect metrics, in one pass."""
    preconditioned = state.selectExpr(
        "team AS opponent", "sign", "residual / diagonal AS probe"
    )
    off_diagonal_terms = skew_join(pairings, preconditioned, ["opponent"]).selectExpr(
        "team", "sign", "sign * meetings * probe AS product"
    )
    diagonal_terms = state.selectExpr("team", "sign", "residual AS product", *_VECTORS)
    agg_exprs = {name: f"sum({name})" for name in ("product", *_VECTORS)}
    metric_exprs = {"largest_residual": "ifnull(max(abs(residual)), 0)"}
    for sign in _SIGNS:
        metric_exprs[f"norm {sign}"] = sum_if(
            f"sign = {sign}", "residual * residual / diagonal"
        )
        metric_exprs[f"curvature {sign}"] = sum_if(
            f"sign = {sign}", "product * residual / diagonal"
        )
    product_df = (
        diagonal_terms.unionByName(off_diagonal_terms, allowMissingColumns=True)
        .groupBy("team", "sign")
        .agg(*to_aliased_columns(agg_exprs))
    )
    return materialize_with_metrics(product_df, "ratings", metric_exprs)
