"""Predicates over multiple columns."""

import functools
import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def all_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.or_, conditions, lit(False))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all `columns` are non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def is_in_tuples(
    columns: Sequence[str], value_tuples: Iterable[Sequence[object]]
) -> Column:
    """Match `columns` against a short list of tuples, in a form that allows predicate pushdown."""
    return any_of(
        all_of(col(name) == value for name, value in zip(columns, values, strict=True))
        for values in value_tuples
    )
