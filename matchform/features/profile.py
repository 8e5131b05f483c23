"""Feature profiling: distributions by outcome and season, and pairwise correlations."""

from pyspark.sql import DataFrame

from matchform.features.matrix import feature_matrix, feature_names
from matchform.functions.football import IS_DECIDED, OUTCOME_SHARES
from matchform.functions.numbers import sum_if
from matchform.functions.sql import call, literal, to_aliased_columns, quote_identifier
from matchform.operators.correlation import correlations
from matchform.operators.distributions import approximate_quantiles, melt, summarize
from matchform.vocabulary import SCHEDULE_FEATURES, UNKNOWN


def feature_summary_by_outcome(df: DataFrame) -> DataFrame:
    """Summarize each feature by outcome, including the number of missing values that training would fill with 0."""
    long_df = melt(df.filter(IS_DECIDED), ["outcome"], feature_names(df), "feature")
    return summarize(long_df, ["feature", "outcome"], {"median": 0.5})


def feature_deciles(df: DataFrame) -> DataFrame:
    """Compute approximate deciles of each feature per season, to detect feature drift."""
    long_df = melt(
        df.na.fill(UNKNOWN, ["season"]), ["season"], feature_names(df), "feature"
    )
    return approximate_quantiles(long_df, ["season", "feature"], 10, "decile")


def feature_correlations(df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of features in the preprocessed feature matrix."""
    pairs = correlations(feature_matrix(df), feature_names(df))
    return pairs.toDF("feature_a", "feature_b", "matches", "correlation")


def outcome_by_schedule(df: DataFrame, max_rest_diff: int = 7) -> DataFrame:
    """Compute outcome shares by weekday, by hour and by rest-day difference, clipped to +/- `max_rest_diff`."""
    clipped_value = f"if(factor = 'rest_days_diff', least(greatest(value, -{max_rest_diff}), {max_rest_diff}), value)"
    return (
        melt(df.filter(IS_DECIDED), ["outcome"], SCHEDULE_FEATURES, "factor")
        .filter("value IS NOT NULL")
        .groupBy(
            "factor",
            *to_aliased_columns({"factor_value": f"int(floor({clipped_value}))"}),
        )
        .agg(*to_aliased_columns({"matches": "count(*)", **OUTCOME_SHARES}))
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its non-null, null and distinct counts, and whether it is a model feature."""
    columns, features = df.columns, feature_names(df)
    # Keep doubles in a numeric field: casting them all to string would cost more than the rest of the job.
    value_structs = [
        (
            f"struct({index}L AS id, {quote_identifier(name)} AS number, string(NULL) AS text)"
            if dtype == "double"
            else f"struct({index}L AS id, double(NULL) AS number, string({quote_identifier(name)}) AS text)"
        )
        for index, (name, dtype) in enumerate(df.dtypes)
    ]
    is_not_null = "(number IS NOT NULL OR text IS NOT NULL)"
    count_aggs = {
        "present_values": sum_if(is_not_null, "count"),
        "missing_values": sum_if(f"NOT {is_not_null}", "count"),
        "distinct_values": f"count_if({is_not_null})",
    }
    value_counts = (
        df.selectExpr(f"inline({call('array', value_structs)})")
        .groupBy("id", "number", "text")
        .count()
    )
    column_ids = df.sparkSession.range(len(columns), numPartitions=1)
    return column_ids.join(
        value_counts.groupBy("id").agg(*to_aliased_columns(count_aggs)), "id", "left"
    ).selectExpr(
        f"{literal(columns)}[id] AS column_name",
        "int(id + 1) AS column_no",
        f"{literal(name in features for name in columns)}[id] AS is_feature",
        *[f"coalesce({name}, 0) AS {name}" for name in count_aggs],
    )
