"""Column names and constants for the football tables."""

# Outcomes in class label order. Probability ties resolve to the earlier outcome.
OUTCOMES = ("away", "draw", "home")
PROBABILITY_COLUMNS = tuple(f"prob_{outcome}" for outcome in OUTCOMES)

# Values of a shot's `result`. Hitting the post counts as on target.
GOAL = "Goal"
ON_TARGET_RESULTS = ("Goal", "SavedShot", "ShotOnPost")
OFF_TARGET_RESULTS = ("Blocked", "Missed")

# Values of a shot's `h_a`.
HOME_SIDE, AWAY_SIDE = SIDES = ("h", "a")

# Match-level columns denormalized onto every shot row, and the shot columns required by the feature job.
HEADER_COLUMNS = ("date", "home_team", "away_team", "home_goals", "away_goals")
SHOT_COLUMNS = ("match_id", *HEADER_COLUMNS, "h_a", "result", "xg")

# Sort order for deduplicating a shot's records: the greatest one is the current version.
SHOT_VERSION_ORDER = ("received_at", "match_id", "h_a", "result", "xg")

# Rolling window size for form features, in matches, and the default rest days for a team's first match.
FORM_WINDOW = 25
DEBUT_REST_DAYS = 7

# Model features, in column order.
SIDE_FEATURES = (
    "roll_xg",
    "roll_points",
    "roll_goals_conceded",
    "roll_goals_scored",
    "venue_points",
    "venue_goals_scored",
    "venue_goals_conceded",
)
FORM_FEATURES = tuple(
    f"{role}_{feature}" for role in ("home", "away") for feature in SIDE_FEATURES
)
SCHEDULE_FEATURES = ("rest_days_diff", "day_code", "hour")
FEATURES = FORM_FEATURES + SCHEDULE_FEATURES

# Placeholder for a missing competition or season in reports.
UNKNOWN = "unknown"
