"""Convert a feature table into training data: numeric features and encoded labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, NumericType

from matchform.functions.numbers import missing_to_zero
from matchform.functions.sql import (
    aliased,
    case_when,
    is_one_of,
    literal,
    to_column_map,
    quote_identifier,
    require_columns,
)
from matchform.operators.running import add_row_numbers
from matchform.operators.skew import skew_join
from matchform.vocabulary import OUTCOMES
from matchform.workspace import materialize

# Row number column used as the key when a table's `match_id` is not an integer.
_SURROGATE_KEY = "_match_no"


def row_key(df: DataFrame) -> str:
    """Return the name of the integer key column used to split and sample a feature matrix."""
    return _SURROGATE_KEY if _SURROGATE_KEY in df.columns else "match_id"


def feature_names(df: DataFrame) -> list[str]:
    """List all numeric columns except the keys and label, in schema order. User-added columns are included."""
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [
        name
        for name in numeric_columns
        if name not in ("match_id", _SURROGATE_KEY, "outcome")
    ]


def feature_values(names: Sequence[str]) -> dict[str, str]:
    """Build expressions that cast each feature to double and replace null and NaN with 0."""
    return {name: missing_to_zero(quote_identifier(name)) for name in names}


def feature_matrix(
    df: DataFrame, keep: Sequence[str] = (), classes: Sequence[str] = OUTCOMES
) -> DataFrame:
    """Select `match_id`, `outcome`, the features and the `keep` columns for matches whose outcome is in `classes`.

    An existing `match_id` of any type is preserved. If the column is absent, it is generated from row numbers.
    """
    require_columns(df, ["outcome"], "feature table")
    labelled_df = df.withColumns(to_column_map({"outcome": "string(outcome)"}))
    valid_df = _with_match_ids(labelled_df.filter(is_one_of("outcome", classes)))
    keys = dict.fromkeys(["match_id", row_key(valid_df)])
    return valid_df.selectExpr(
        *keys, "outcome", *aliased(feature_values(feature_names(df))), *keep
    )


def get_distinct_classes(df: DataFrame, max_classes: int) -> tuple[str, ...]:
    """Return distinct non-null outcomes as strings, in code point order. Raise ValueError if over `max_classes`."""
    require_columns(df, ["outcome"], "feature table")
    labels = (
        df.selectExpr("string(outcome) AS label")
        .dropna()
        .distinct()
        .take(max_classes + 1)
    )
    if len(labels) > max_classes:
        raise ValueError(
            f"The outcome has more than {max_classes} different values, too many for classes"
        )
    return tuple(sorted(row["label"] for row in labels))


def rename_outcomes(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Map custom `labels` for away win, draw and home win to the standard outcomes. Other values are unchanged."""
    require_columns(df, ["outcome"], "feature table")
    if not len(labels) == len(set(labels)) == len(OUTCOMES):
        raise ValueError(f"Give a different label for each of {', '.join(OUTCOMES)}")
    mapped_outcome = case_when(
        "string(outcome)",
        {label: literal(name) for label, name in zip(labels, OUTCOMES)},
    )
    return df.withColumns(
        to_column_map({"outcome": f"coalesce({mapped_outcome}, string(outcome))"})
    )


class LabelIndexer:
    """Maps the distinct labels of a column to zero-based indices, in code point order.

    `classes` is the lookup table of `label_index` and `label`.
    """

    def __init__(self, df: DataFrame, column: str = "outcome"):
        self._column = column
        labels = (
            df.selectExpr(f"{quote_identifier(column)} AS label").dropna().distinct()
        )
        indexed = add_row_numbers(labels, [], ["label"], "place").selectExpr(
            "int(place - 1) AS label_index", "label"
        )
        self.classes = materialize(indexed, "classes")

    def encode(self, df: DataFrame) -> DataFrame:
        """Add `label_index`. An unseen label fails the job; a null label gets a null index."""
        label = quote_identifier(self._column)
        index_expr = f"if({label} IS NULL, NULL, coalesce(label_index, raise_error('Unknown label: ' || {label})))"
        encoded = skew_join(
            df,
            self.classes.withColumnRenamed("label", self._column),
            [self._column],
            "left",
        )
        return encoded.selectExpr(
            *map(quote_identifier, df.columns), f"{index_expr} AS label_index"
        )

    def decode(self, df: DataFrame, output_column: str = "decoded") -> DataFrame:
        """Look up the label for each `label_index` and add it as `output_column`."""
        decoded = skew_join(
            df,
            self.classes.withColumnRenamed("label", output_column),
            ["label_index"],
            "left",
        )
        return decoded.selectExpr(*map(quote_identifier, [*df.columns, output_column]))


def _with_match_ids(df: DataFrame) -> DataFrame:
    """Add a surrogate key unless `match_id` is an integer. Rows are numbered by content for reproducible splits."""
    if "match_id" in df.columns and isinstance(
        df.schema[row_key(df)].dataType, IntegralType
    ):
        return df
    # `_position` only breaks ties between identical rows, which lets a large group of duplicates span blocks.
    materialized = materialize(
        df.selectExpr("*", "monotonically_increasing_id() AS _position"), "unkeyed-rows"
    )
    key = _SURROGATE_KEY if "match_id" in df.columns else "match_id"
    return add_row_numbers(
        materialized, [], [*map(quote_identifier, df.columns), "_position"], key
    ).drop("_position")
