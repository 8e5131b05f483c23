"""Base class and persistence helpers for fitted outcome models."""

import json
import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from matchform.evaluation.metrics import classification_report
from matchform.functions.numbers import share
from matchform.functions.probabilities import (
    predicted_class,
    log_loss,
    probability_columns,
)
from matchform.functions.sql import (
    is_one_of,
    literal,
    to_column_map,
    require_columns,
    explode_rows,
)
from matchform.sources.files import is_complete
from matchform.vocabulary import OUTCOMES
from matchform.workspace import materialize_with_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Scored rows and their metrics. The metrics are None if there are no rows."""

    scored: DataFrame
    accuracy: float | None
    log_loss: float | None
    classes: Sequence[str] = OUTCOMES

    @property
    def report(self) -> DataFrame:
        """Precision, recall, F1 and support per class, with macro and weighted averages."""
        return classification_report(self.scored, classes=self.classes)


class OutcomeModel(ABC):
    """A fitted classifier that predicts probabilities for `classes` (match outcomes by default) from `features`."""

    def __init__(
        self,
        spark: SparkSession,
        features: Sequence[str],
        classes: Sequence[str] = OUTCOMES,
    ):
        self.spark = spark
        self.features = list(features)
        self.classes = tuple(classes)

    def predict_proba(self, df: DataFrame) -> DataFrame:
        """Add a `prob_<class>` column for each class. Missing feature values are treated as 0, as in training."""
        require_columns(df, self.features, "table to score")
        return self._probabilities(df)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the probability columns and `predicted`, the most likely class."""
        return self.predict_proba(df).withColumn(
            "predicted", expr(predicted_class(self.classes))
        )

    def evaluate(self, df: DataFrame) -> Evaluation:
        """Score rows labelled with `outcome` and compute evaluation metrics in a single pass."""
        metric_exprs = {
            "unknown": f"count(*) - count_if({is_one_of('outcome', self.classes)})",
            "accuracy": share("predicted = outcome"),
            "log_loss": f"avg({log_loss(classes=self.classes)})",
        }
        scored, metrics = materialize_with_metrics(
            self.predict(df), "scored", metric_exprs
        )
        if metrics["unknown"]:
            raise ValueError(
                f"{metrics['unknown']} rows have an outcome other than {', '.join(self.classes)}"
            )
        return Evaluation(
            scored, metrics["accuracy"], metrics["log_loss"], self.classes
        )

    def feature_importances(self, top_n: int | None = None) -> DataFrame:
        """Rank features by their share of total split gain, returning `place`, `feature` and `importance`."""
        gains = self._feature_gains()
        total_gain = sum(gains) or 1.0
        ranking = sorted(
            zip(self.features, gains), key=lambda entry: (-entry[1], entry[0])
        )
        rows_expr = explode_rows(
            {
                "place": literal(rank),
                "feature": literal(name),
                "importance": literal(gain / total_gain),
            }
            for rank, (name, gain) in enumerate(ranking, start=1)
        )
        importances = self.spark.range(1, numPartitions=1).selectExpr(rows_expr)
        return (
            importances if top_n is None else importances.filter(col("place") <= top_n)
        )

    def save(self, path: str) -> None:
        """Save the model with its class and feature order. Use `load_model` to load it."""
        require_unsaved(self.spark, path)
        params_dir = f"parameters-{uuid.uuid4().hex}"
        metadata = {
            "kind": type(self).__name__,
            "classes": self.classes,
            "features": self.features,
        }
        metadata |= {
            "parameters": params_dir,
            **self._save_parameters(f"{path}/{params_dir}"),
        }
        metadata_df = self.spark.range(1, numPartitions=1).select(
            lit(json.dumps(metadata))
        )
        # Write the metadata last so that partial output from an interrupted save is never loaded.
        metadata_df.write.mode("append").text(f"{path}/description")

    @abstractmethod
    def _probabilities(self, df: DataFrame) -> DataFrame:
        """Return `df` with the probability columns added."""

    @abstractmethod
    def _feature_gains(self) -> Sequence[float]:
        """Return the total split gain of each feature, in the order of `features`."""

    @abstractmethod
    def _save_parameters(self, path: str) -> dict[str, Any]:
        """Write the model parameters and return any extra metadata needed to load them."""


class Uninformed(OutcomeModel):
    """Fallback model for an empty training set. Predicts uniform class probabilities."""

    def __init__(
        self,
        spark: SparkSession,
        features: Sequence[str],
        classes: Sequence[str] = OUTCOMES,
    ):
        super().__init__(spark, features, classes)
        log.warning("This model had no rows to learn from")

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, metadata: Mapping[str, Any]
    ) -> "Uninformed":
        """Restore the model from its metadata; there are no parameters to read."""
        return cls(spark, metadata["features"], metadata["classes"])

    def _probabilities(self, df: DataFrame) -> DataFrame:
        uniform_probability = literal(1 / len(self.classes))
        return df.withColumns(
            to_column_map(
                dict.fromkeys(probability_columns(self.classes), uniform_probability)
            )
        )

    def _feature_gains(self) -> Sequence[float]:
        return [0.0] * len(self.features)

    def _save_parameters(self, path: str) -> dict[str, Any]:
        return {}


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether a fully saved model exists at `path`."""
    return is_complete(spark, f"{path}/description")


def require_unsaved(spark: SparkSession, path: str) -> None:
    """Raise FileExistsError if a model exists at `path`. Models are never overwritten, as a job may be reading them."""
    if is_saved(spark, path):
        raise FileExistsError(f"A model is already saved at {path}")


def read_model_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the metadata written by `OutcomeModel.save` for the model at `path`."""
    if not is_saved(spark, path):
        raise FileNotFoundError(f"There is no saved model at {path}")
    return json.loads(spark.read.text(f"{path}/description").first()["value"])
