"""Test the generic operators against brute-force results, with and without hot key splitting."""

import math
import random
import statistics
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from matchform.functions.sql import literal, quote_identifier
from matchform.operators import sampling
from matchform.operators.correlation import correlations
from matchform.operators.distributions import (
    approximate_quantiles,
    histogram,
    summarize,
)
from matchform.operators.running import top_n_per_key, add_row_numbers, running_totals
from matchform.operators.skew import (
    BLOCK_COLUMN,
    split_hot_keys,
    build_hot_key_filter,
    skew_join,
)
from matchform.operators.trailing import TrailingWindow
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def events():
    """Return (key, time, lane, integer, float) rows with two hot keys ("hot" and null) and one rare lane value."""
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot", None, f"k{time % 30}"]),
            time,
            rng.random() < 0.06,
            rng.choice([None, 1, 5]),
            time / 7,
        )
        for time in range(400)
    ]


@pytest.fixture(scope="module")
def table(spark, events):
    return make_df(
        spark, **dict(zip(["key", "time", "lane", "whole", "fraction"], zip(*events)))
    )


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def mean(values):
    non_null = [value for value in values if value is not None]
    return statistics.fmean(non_null) if non_null else None


def test_splits_only_hot_keys_into_small_blocks(splitting, table):
    blocks = split_hot_keys(table, ["key"], ["time"])
    block_sizes = blocks.cut.groupBy("key", BLOCK_COLUMN).count().collect()
    assert {row["key"] for row in block_sizes} == {"hot", None}
    assert max(row["count"] for row in block_sizes) < 50


def test_skips_hot_key_detection_for_small_tables(table):
    assert build_hot_key_filter(table, ["key"]) is None


@pytest.mark.parametrize("depth", [1, 4, 90])
def test_trailing_window_spans_multiple_blocks(splitting, table, events, depth):
    window = TrailingWindow(table, ["key"], ["time"], depth, lanes=["lane"])
    columns = {
        "rows_before": window.count(depth),
        "whole_before": window.mean("whole", depth),
        "fraction_in_lane": window.mean("fraction", depth, "lane"),
        "whole_so_far": window.mean("whole", depth, "lane", with_current=True),
        "last_time": window.previous("time"),
    }
    expected = []
    for event in events:
        preceding = [other for other in events[: event[1]] if other[0] == event[0]]
        lane_rows = [other for other in preceding if other[2] == event[2]]
        means = [(preceding, 3), (lane_rows, 4), ([*lane_rows, event], 3)]
        means = [mean(row[column] for row in rows[-depth:]) for rows, column in means]
        expected.append(
            (
                event[1],
                len(preceding[-depth:]),
                *means,
                preceding[-1][1] if preceding else None,
            )
        )
    assert_same_rows(window.with_columns(columns).select("time", *columns), expected)


def test_trailing_window_rejects_excess_depth_and_undeclared_lane(table):
    window = TrailingWindow(table, ["key"], ["time"], 3)
    with pytest.raises(ValueError, match="1 to 3 rows"):
        window.mean("whole", 4)
    with pytest.raises(ValueError, match="narrowed"):
        window.mean("whole", 3, "lane")


def test_running_totals_continue_across_blocks(splitting, table, events):
    expected = []
    for key in {event[0] for event in events}:
        times = [event[1] for event in reversed(events) if event[0] == key]
        expected += zip(times, accumulate(times))
    assert_same_rows(
        running_totals(table, ["key"], ["time DESC"], {"total": "time"}).select(
            "time", "total"
        ),
        expected,
    )


def test_add_row_numbers_without_partition_keys(splitting, table):
    assert_same_rows(
        add_row_numbers(table, [], ["-time"], "place").select("time", "place"),
        [(t, 400 - t) for t in range(400)],
    )


@pytest.mark.parametrize("count", [2, 1200])
def test_top_n_per_key_with_small_and_large_n(spark, splitting, count):
    top_df = top_n_per_key(
        spark.range(3000).selectExpr("id", "id % 2 AS key"),
        ["key"],
        ["id"],
        count,
        "place",
    )
    assert_same_rows(
        top_df, [(row_id, row_id % 2, row_id // 2 + 1) for row_id in range(2 * count)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, splitting, table, how):
    lookup_df = make_df(
        spark, key=["hot", "hot", "k1", None, "absent"], detail=[1, 2, 3, 4, 5]
    )
    assert_same_rows(
        skew_join(table, lookup_df, ["key"], how), table.join(lookup_df, "key", how)
    )


def test_exact_quantiles_match_numpy_and_approximate_quantiles_are_within_tolerance(
    spark,
):
    rng = np.random.default_rng(2)
    groups = {
        "smooth": rng.lognormal(size=30_001),
        "steps": rng.integers(4, size=5000).astype(float),
        "gap at the median": np.repeat([-1e9, 1e9], 501),
        "constant": np.full(2000, 0.1),
        "two": np.array([1.0, 2.0]),
    }
    names = [name for name, values in groups.items() for _ in values]
    df = make_df(
        spark, name=names, value=np.concatenate(list(groups.values()))
    ).repartition(5)
    quantiles = {"high": 0.999, "median": 0.5, "near_median": 0.501, "low": 0.0}
    exact_df = summarize(df, ["name"], quantiles)
    assert_same_rows(
        exact_df.select("name", "std", *quantiles),
        [
            (name, values.std(ddof=1), *np.quantile(values, list(quantiles.values())))
            for name, values in groups.items()
        ],
    )
    assert exact_df.filter("name = 'constant'").first()["std"] == 0
    for name, decile, size, estimate in approximate_quantiles(
        df, ["name"], 10, "decile"
    ).collect():
        assert size == len(groups[name])
        assert (groups[name] < estimate).sum() <= (decile / 10 + 0.002) * size + 1
        assert (groups[name] <= estimate).sum() >= (decile / 10 - 0.002) * size - 1


@pytest.mark.parametrize(
    "values",
    [[n / 100 for n in range(7, 88)], [0.3, 0.3]],
    ids=["on the edges", "constant"],
)
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values, 20)
    expected = list(zip(range(20), edges, edges[1:], counts.tolist()))
    assert_same_rows(histogram(make_df(spark, value=values), [], 20), expected)


def test_correlations_handle_large_offsets_and_constant_columns(spark):
    a, b = np.random.default_rng(3).normal(size=(2, 500))
    df = make_df(spark, **{"a.x": a + 1e7, "b": a + b, "c": np.full(500, 0.1)})
    expected = [
        ("a.x", "b", 500, np.corrcoef(a, a + b)[0, 1]),
        ("a.x", "c", 500, None),
        ("b", "c", 500, None),
    ]
    assert_same_rows(correlations(df, df.columns), expected)
    assert_same_rows(correlations(df.limit(0), ["b", "c"]), [("b", "c", 0, None)])


@pytest.mark.parametrize(
    ("sizes", "share", "quotas"),
    [
        ((31, 20, 50), 0.2, (7, 4, 10)),
        ((1, 1, 1), 0.2, (1, 0, 0)),
        ((50, 25, 25), 0.07, (3, 2, 2)),
    ],
)
def test_class_quotas_use_largest_remainder_method(sizes, share, quotas):
    assert sampling.allocate_class_quotas(dict(zip("adh", sizes)), share) == dict(
        zip("adh", quotas)
    )


def test_stratified_split_is_exact_uniform_and_independent_of_partitioning(
    spark, monkeypatch
):
    df = spark.range(5003).selectExpr(
        "id", "CASE WHEN id = 0 THEN 'a' WHEN id % 3 = 0 THEN 'b' ELSE 'c' END AS kind"
    )

    def collect_holdout(input_df, seed=42):
        split_df = sampling.stratified_split(input_df, "id", "kind", seed=seed)
        return dict(split_df.filter("split = 'test'").select("id", "kind").collect())

    holdout = collect_holdout(df)
    assert Counter(holdout.values()) == {"b": 334, "c": 667}
    assert abs(statistics.fmean(holdout) - 2501) < 150
    assert len(holdout.keys() & collect_holdout(df, seed=43).keys()) < 260
    # Use two bits per pass to force as many search passes as a very large table would need.
    monkeypatch.setattr(sampling, "_BITS_PER_PASS", 2)
    assert collect_holdout(df.repartition(3)) == holdout


def test_stratified_folds_distribute_each_class_evenly(splitting, table):
    fold_sizes = (
        sampling.stratified_folds(table, "time", "lane", 3)
        .groupBy("lane", "fold")
        .count()
        .collect()
    )
    for lane in (True, False):
        counts = [row["count"] for row in fold_sizes if row["lane"] == lane]
        assert len(counts) == 3 and max(counts) - min(counts) <= 1


def test_sample_has_exact_size_and_is_independent_of_partitioning(table, events):
    sample_df = sampling.sample_rows(table, "time", 10, 42, by=["key"])
    key_counts = Counter(event[0] for event in events)
    assert Counter(row["key"] for row in sample_df.collect()) == {
        key: min(n, 10) for key, n in key_counts.items()
    }
    assert_same_rows(
        sampling.sample_rows(table.repartition(5), "time", 10, 42, by=["key"]),
        sample_df,
    )


def test_literals_and_identifiers_round_trip_through_sql(spark):
    values = [
        "it's",
        "back\\slash\\",
        '${spark.app.name} "x"\n%_',
        -(2**63),
        0.1 + 0.2,
        math.inf,
        True,
        None,
        [1, 2],
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert spark.range(1).toDF("a.b `c`").selectExpr(
        quote_identifier("a.b `c`")
    ).columns == ["a.b `c`"]
