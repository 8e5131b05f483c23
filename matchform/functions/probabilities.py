"""Row-level SQL expressions over per-outcome probability columns. Losses also require the `outcome` column."""

from collections.abc import Iterable, Sequence

from matchform.functions.numbers import sum_terms
from matchform.functions.sql import call, case_when, literal, quote_identifier
from matchform.vocabulary import OUTCOMES, PROBABILITY_COLUMNS

# Probabilities are clipped to [EPSILON, 1 - EPSILON] to keep losses finite.
EPSILON = 2.0**-52

# Whether all probabilities are in [0, 1], which rules out nulls, NaNs and percentages.
HAS_VALID_PROBABILITIES = (
    "(" + " AND ".join(f"{p} >= 0 AND {p} <= 1" for p in PROBABILITY_COLUMNS) + ")"
)

# The highest probability and its outcome. Ties resolve to away, then draw.
CONFIDENCE = call("greatest", PROBABILITY_COLUMNS)
PREDICTED = f"CASE {CONFIDENCE} WHEN prob_away THEN 'away' WHEN prob_draw THEN 'draw' WHEN prob_home THEN 'home' END"
IS_CORRECT = f"({PREDICTED} = outcome)"


def probability_columns(classes: Sequence[str], prefix: str = "prob") -> list[str]:
    """Return a `<prefix>_<class>` column name for each class.

    Underscores are added to avoid collisions under Spark's case-insensitive name resolution, and to prevent
    `${...}` variable substitution.
    """
    names: dict[str, str] = {}
    for label in classes:
        name = f"{prefix}_{label}".replace("${", "$_{")
        while name.upper().casefold() in names:
            name += "_"
        names[name.upper().casefold()] = name
    return list(names.values())


def predicted_class(classes: Sequence[str]) -> str:
    """Return the most probable of `classes`, or null if all probabilities are null. Ties resolve to the first."""
    probs = call("array", map(quote_identifier, probability_columns(classes)))
    return (
        f"get({literal(classes)}, int(array_position({probs}, array_max({probs}))) - 1)"
    )


def true_probability(prefix: str = "prob", classes: Sequence[str] = OUTCOMES) -> str:
    """Select the probability of the true outcome from the `<prefix>_<outcome>` columns."""
    return case_when(
        "outcome",
        dict(zip(classes, map(quote_identifier, probability_columns(classes, prefix)))),
    )


def log_loss(prefix: str = "prob", classes: Sequence[str] = OUTCOMES) -> str:
    """Compute the negative natural log of the true outcome's clipped probability."""
    return f"(-ln(least(greatest({true_probability(prefix, classes)}, {literal(EPSILON)}), {literal(1 - EPSILON)})))"


def brier_score(prefix: str = "prob") -> str:
    """Compute the sum of squared errors between the probabilities and the one-hot encoded outcome."""
    errors = [f"({prefix}_{label} - double(outcome = '{label}'))" for label in OUTCOMES]
    return sum_terms(f"{error} * {error}" for error in errors)


def ranked_probability_score(prefix: str = "prob") -> str:
    """Compute the mean squared error of cumulative probabilities, which penalizes a draw less than the opposite win."""
    away_error = f"({prefix}_away - double(outcome = 'away'))"
    away_or_draw_error = f"({prefix}_away + {prefix}_draw - double(outcome <> 'home'))"
    return f"(({away_error} * {away_error} + {away_or_draw_error} * {away_or_draw_error}) / 2)"


def entropy(probabilities: Iterable[str] = PROBABILITY_COLUMNS) -> str:
    """Compute Shannon entropy: the sum of -p ln(p) over the positive probabilities."""
    return sum_terms(f"if({p} > 0, -{p} * ln({p}), 0D)" for p in probabilities)
