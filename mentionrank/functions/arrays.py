"""Helpers built on Spark's array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    explode,
    transform,
)


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a generator so it is evaluated only once per row.

    Predicate pushdown duplicates a projected expression into the filter, even for null checks
    inferred from a join. Spark cannot push such a filter below a generator.
    """
    return explode(array(value))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``func``.

    An expression inlined in a lambda would otherwise be re-evaluated for every array element.
    """
    return transform(array(value), func)[0]


def scan(
    values: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Like ``aggregate``, but return ``initial`` followed by the accumulator after each element.

    The result array is copied at each step, so use this only on arrays of bounded length.
    """
    return aggregate(
        values,
        array(initial),
        lambda acc, x: array_append(acc, merge(element_at(acc, -1), x)),
    )
