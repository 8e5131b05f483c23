"""Numeric SQL expressions that treat NaN as missing and default empty sums to zero."""

from collections.abc import Iterable


def nan_to_null(value: str) -> str:
    """Replace NaN with null, so that aggregates skip it."""
    return f"nanvl(double({value}), double(NULL))"


def missing_to_zero(value: str) -> str:
    """Replace null and NaN with 0."""
    return f"coalesce(nanvl(double({value}), 0D), 0D)"


def is_finite(value: str) -> str:
    """Check that a value is neither NaN nor infinite; null stays null. Relies on Spark ordering NaN above infinity."""
    return f"(abs({value}) < double('inf'))"


def sum_ignoring_missing(value: str) -> str:
    """Sum `value` across rows, ignoring nulls and NaNs and defaulting to 0."""
    return f"coalesce(sum({nan_to_null(value)}), 0D)"


def sum_if(condition: str, value: str) -> str:
    """Sum `value` across rows matching `condition`; all other rows contribute 0."""
    return f"sum(if({condition}, {value}, 0))"


def share(condition: str) -> str:
    """Compute the fraction of rows matching `condition`, ignoring rows where it is null."""
    return f"avg(double({condition}))"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide two values, returning 0 if the denominator is 0 or either value is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def sum_terms(terms: Iterable[str]) -> str:
    """Sum several expressions row-wise, from left to right."""
    return f"({' + '.join(terms)})"
