"""Match outcome probabilities and expected points, assuming each shot scores independently with probability xG.

The goal difference is a sum of independent shot outcomes, so its characteristic function is a product over shots.
In log space this is a sum that Spark aggregates map-side. The inverse discrete Fourier transform turns a few dozen
such sums per match into exact probabilities (Fernandez and Williams, 2010). No task needs all of a match's
shots, and the cost is linear in the number of shots.
"""

from pyspark.sql import DataFrame

from matchform.features.matches import HAS_SIDE
from matchform.functions.numbers import sum_ignoring_missing
from matchform.functions.sql import to_aliased_columns
from matchform.operators.skew import skew_join
from matchform.session import estimate_tasks_for_rows
from matchform.vocabulary import HOME_SIDE
from matchform.workspace import materialize

_ANGLE = "(2 * pi() * frequency / width)"

# Goal-difference bounds for each outcome, clipped to the match's reachable range from `low` to `high`.
_GOAL_DIFFERENCES = {
    "prob_away": ("low", "least(high, -1)"),
    "prob_draw": ("greatest(low, 0)", "least(high, 0)"),
    "prob_home": ("greatest(low, 1)", "high"),
}


def expected_points(shots: DataFrame) -> DataFrame:
    """Compute away, draw and home probabilities and both teams' expected points for each match in the match table."""
    sign = (
        f"if({HAS_SIDE} AND xg >= 0 AND xg <= 1, if(h_a = '{HOME_SIDE}', 1, -1), NULL)"
    )
    signed_shots = shots.filter("match_id IS NOT NULL").selectExpr(
        "*", f"{sign} AS sign"
    )
    matches = materialize(
        _goal_difference_ranges(signed_shots), "goal-difference-ranges"
    )
    valid_shots = signed_shots.filter("sign IS NOT NULL").select(
        "match_id", "sign", "xg"
    )
    # Each task holds aggregation state per match and frequency, so bound the number of matches per task.
    num_tasks = estimate_tasks_for_rows(shots.sparkSession, shots.count())
    shots_with_ranges = skew_join(
        valid_shots,
        matches.select("match_id", "width", "frequencies"),
        ["match_id"],
        tasks=num_tasks,
    )
    coefficients = _characteristic_function(shots_with_ranges)
    probabilities = {
        name: _probability(lower, upper)
        for name, (lower, upper) in _GOAL_DIFFERENCES.items()
    }
    return (
        matches.join(coefficients, "match_id", "left")
        .groupBy("match_id", "low", "high", "width")
        .agg(*to_aliased_columns(probabilities))
        .selectExpr(
            "match_id",
            *probabilities,
            "3 * prob_home + prob_draw AS home_expected_points",
            "3 * prob_away + prob_draw AS away_expected_points",
        )
    )


def _goal_difference_ranges(signed_shots: DataFrame) -> DataFrame:
    """Compute each match's goal-difference mean and range, an odd `width` covering it, and the frequency count.

    By Bernstein's inequality, less than 1e-15 of the probability mass lies beyond 8.4 standard deviations plus 24
    goals from the mean, and the characteristic function is below 1e-17 at angles above 14 / deviation. So at most
    about 64 frequencies are needed, regardless of the number of shots.
    """
    agg_exprs = {
        "is_placeable": "least(count(date), count(home_team), count(away_team)) > 0",
        "home_chances": "count_if(sign > 0)",
        "away_chances": "count_if(sign < 0)",
        "mean": sum_ignoring_missing("sign * xg"),
        "deviation": f"sqrt({sum_ignoring_missing('abs(sign) * xg * (1 - xg)')})",
    }
    return (
        signed_shots.groupBy("match_id")
        .agg(*to_aliased_columns(agg_exprs))
        .filter("is_placeable")
        .selectExpr(
            "match_id",
            "mean",
            "14 / greatest(deviation, 1) AS widest_angle",
            "greatest(-away_chances, floor(mean - 8.4D * deviation - 24)) AS low",
            "least(home_chances, ceil(mean + 8.4D * deviation + 24)) AS high",
        )
        .selectExpr("*", "(high - low + 1) | 1 AS width")
        .selectExpr(
            "*",
            "int(least(width div 2, ceil(widest_angle * width / (2 * pi())))) AS frequencies",
        )
    )


def _characteristic_function(shots: DataFrame) -> DataFrame:
    """Compute the modulus and phase per match and frequency. The phase is centred on the mean to keep it small."""
    agg_exprs = {
        "modulus": "exp(sum(log1p(-4 * xg * (1 - xg) * half_sine * half_sine)) / 2)",
        "phase": f"sum(sign * (atan2(xg * sin({_ANGLE}), 1 - 2 * xg * half_sine * half_sine) - xg * {_ANGLE}))",
    }
    return (
        shots.selectExpr("*", "explode(sequence(1, frequencies)) AS frequency")
        .selectExpr("*", f"sin({_ANGLE} / 2) AS half_sine")
        .groupBy("match_id", "frequency")
        .agg(*to_aliased_columns(agg_exprs))
    )


def _probability(lower: str, upper: str) -> str:
    """Build an aggregate over frequencies for the probability that the goal difference is in [`lower`, `upper`]."""
    count = f"greatest({upper} - {lower} + 1, 0)"
    fourier_term = f"modulus * cos(phase + {_ANGLE} * (mean - ({lower} + {upper}) / 2))"
    fourier_sum = sum_ignoring_missing(
        f"{fourier_term} * sin({_ANGLE} * {count} / 2) / sin({_ANGLE} / 2)"
    )
    return f"least(greatest(({count} + 2 * {fourier_sum}) / width, 0), 1)"
