"""Small helpers for building expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    call_function,
    col,
    get,
    lit,
    pmod,
    transform,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(or_, conditions)


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), column(value))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", column(value) - pmod(value, lit(divisor)), lit(divisor))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    An expression inside the lambda of an array function is otherwise re-evaluated for every element.
    """
    return transform(array(value), func)[0]


def deduplicate_entries(entries: Column) -> Column:
    """Sort and deduplicate an array of ``struct<key, value>`` by key, keeping the last entry for each key."""

    def compare_keys(left: Column, right: Column) -> Column:
        return (
            when(left["key"] < right["key"], -1)
            .when(left["key"] > right["key"], 1)
            .otherwise(0)
        )

    return evaluate_once(
        array_sort(entries, compare_keys),
        lambda ordered: F.filter(
            ordered,
            lambda entry, i: ~entry["key"].eqNullSafe(get(ordered, i + 1)["key"]),
        ),
    )
