"""Test random forests that infer their classes from the labels in the input table."""

import math

import pytest

from matchform.cli import main
from matchform.operators.sampling import allocate_class_quotas
from matchform.plans import models
from tests.comparing import assert_same_rows, run_sql


def make_labelled_df(spark, labels, rows_per_label=10):
    rows = [
        (f"m-{x}-{i}", x, label)
        for x, label in enumerate(labels)
        for i in range(rows_per_label)
    ]
    return spark.createDataFrame(rows, "match_id string, x int, outcome string")


def test_cli_trains_with_inferred_classes(spark, tmp_path):
    (tmp_path / "table.csv").write_text(
        "\n".join(["x,outcome", *(f"{n % 2},{'WL'[n % 2]}" for n in range(40))])
    )
    options = ["--own-classes", "--settings", '{"trees": 3, "class_weights": {"W": 2}}']
    assert (
        main(
            ["train", str(tmp_path / "table.csv"), str(tmp_path / "run"), *options],
            spark,
        )
        == 0
    )
    test_df = spark.read.parquet(str(tmp_path / "run/matches")).where("split = 'test'")
    assert_same_rows(
        test_df.select("outcome", "prob_W", "predicted").distinct(),
        [("W", 1.0, "W"), ("L", 0.0, "L")],
    )


def test_class_weights_increase_draw_probability_on_sample_tables(spark, data_dir):
    scores = models.train_evaluate_own_classes(spark, data_dir).toPandas()
    counts = (
        run_sql("SELECT outcome FROM processed_matches", data_dir)
        .to_pandas()
        .outcome.value_counts()
    )
    top1 = scores.sort_values(
        ["probability", "label_index"], ascending=[False, True]
    ).drop_duplicates("match_id")
    assert sorted(set(zip(scores.label_index, scores.label))) == list(
        enumerate(sorted(counts.index))
    )
    assert {
        label: (top1.outcome == label).sum() for label in counts.index
    } == allocate_class_quotas(dict(counts), 0.2)
    assert list(scores.groupby("match_id").probability.sum()) == pytest.approx(
        [1] * len(top1)
    )
    assert (top1.predicted == top1.label).all() and 0.42 < (
        top1.predicted == top1.outcome
    ).mean() < 0.75
    assert (
        scores[scores.label == "draw"].probability.mean()
        > counts["draw"] / counts.sum() + 0.02
    )
