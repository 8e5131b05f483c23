"""SQL expressions for match outcomes and league points."""

from matchform.functions.numbers import share
from matchform.functions.sql import is_one_of
from matchform.vocabulary import OUTCOMES

# The outcome label of a match, derived from its score.
OUTCOME = "CASE WHEN home_goals > away_goals THEN 'home' WHEN home_goals = away_goals THEN 'draw' ELSE 'away' END"

# Whether a row's `outcome` is one of the three valid labels, rather than missing or void.
IS_DECIDED = is_one_of("outcome", OUTCOMES)

# Aggregate expressions for the share of rows with each `outcome`.
OUTCOME_SHARES = {
    f"{label}_share": share(f"outcome = '{label}'")
    for label in ("home", "draw", "away")
}


def points(goals_for: str, goals_against: str) -> str:
    """Compute league points: 3 for a win, 1 for a draw, 0 for a loss."""
    return f"CASE WHEN {goals_for} > {goals_against} THEN 3 WHEN {goals_for} = {goals_against} THEN 1 ELSE 0 END"
