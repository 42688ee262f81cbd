"""Helpers for combining boolean columns with SQL null semantics."""

import operator
from functools import reduce

from pyspark.sql import Column


def all_of(*conditions: Column) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(*conditions: Column) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)
