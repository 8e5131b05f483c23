"""Test the executor-side steps of the tree learners: feature binning and bootstrap weighting."""

import numpy as np
import pytest
from matchform.models.examples import compute_bin_edges, bootstrap_weights


def purity(labels, weights):
    return (np.bincount(labels, weights) ** 2).sum() / weights.sum()


def test_high_frequency_value_gets_its_own_bin():
    values = np.float32([-1, *[0] * 5000, *range(1, 300)])
    bins = np.searchsorted(compute_bin_edges(values, 32), values)
    assert set(values[bins == bins[1]]) == {0} and bins.max() < 32


def test_bootstrap_weights_are_poisson_and_differ_between_trees():
    first, second = (
        bootstrap_weights(np.arange(-50_000, 50_000), 42, tree) for tree in (0, 1)
    )
    assert [first.mean(), first.var(), (first == 0).mean()] == pytest.approx(
        [1, 1, np.exp(-1)], abs=0.02
    )
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02
