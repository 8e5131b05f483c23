"""Read and write the Parquet tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from matchform.sources.files import require_replaceable

# Input feed schemas. Streaming reads need an explicit schema; batch reads infer it from the files.
FEED_SCHEMAS = {
    "shot_log": (
        "shot_id bigint, match_id bigint, date timestamp_ntz, home_team string, away_team string, "
        "home_goals bigint, away_goals bigint, h_a string, result string, xg double, match_minute int, "
        "player_id bigint, situation string, competition string, season string, note string, "
        "received_at timestamp_ntz"
    ),
    "match_forecasts": (
        "forecast_id bigint, model_name string, match_id bigint, scored_at timestamp_ntz, "
        "prob_away double, prob_draw double, prob_home double"
    ),
    "odds_quotes": (
        "quote_id bigint, match_id bigint, bookmaker string, quoted_at timestamp_ntz, "
        "odds_away double, odds_draw double, odds_home double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name` in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`; it may be a single file or a directory of files."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet, overwriting any previous output, and read it back."""
    require_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
