"""Null-check predicates."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*col_names: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this keeps NaN and supports predicate pushdown."""
    return reduce(operator.and_, [F.col(name).isNotNull() for name in col_names])
