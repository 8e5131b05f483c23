"""Optional cleaning for the two issues that distort form most: duplicate shots and inconsistent team names."""

from pyspark.sql import DataFrame

from matchform.audits.shot_log import team_name_variants
from matchform.functions.numbers import nan_to_null
from matchform.functions.sql import to_column_map
from matchform.operators.running import latest_per_key
from matchform.operators.skew import skew_join
from matchform.vocabulary import HEADER_COLUMNS, SHOT_VERSION_ORDER
from matchform.workspace import materialize


def deduplicate_shots(shots: DataFrame) -> DataFrame:
    """Keep the latest record for each `shot_id`, so resent or revised shots are counted once."""
    normalized = shots.withColumns(to_column_map({"xg": nan_to_null("xg")}))
    return latest_per_key(
        normalized, ["shot_id"], [*SHOT_VERSION_ORDER, *HEADER_COLUMNS]
    )


def canonicalize_team_names(matches: DataFrame, shots: DataFrame) -> DataFrame:
    """Replace home and away team names with their most frequent spelling in `shots`, merging split histories."""
    variants = materialize(
        team_name_variants(shots).select("team", "main_name"), "name-variants"
    )
    renamed = matches
    for team_column in ("home_team", "away_team"):
        renamed = skew_join(
            renamed, variants.toDF(team_column, "main_name"), [team_column], "left"
        )
        renamed = renamed.withColumns(
            to_column_map({team_column: f"coalesce(main_name, {team_column})"})
        ).select(matches.columns)
    return renamed
