"""Column expressions for arrays, mostly arrays of structs."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def select_struct_fields(record: Column, fields: Sequence[str]) -> Column:
    """Select ``fields`` from a struct. A null struct yields a struct of nulls."""
    return F.struct(*[record[field].alias(field) for field in fields])


def select_array_fields(records: Column, fields: Sequence[str]) -> Column:
    """Select ``fields`` from each struct in an array, preserving order, null elements and null arrays."""
    return F.transform(
        records,
        lambda record: F.when(record.isNotNull(), select_struct_fields(record, fields)),
    )


def array_mean(numbers: Column) -> Column:
    """Return the mean of an array's non-null elements, or null if there are none."""
    non_null = F.array_compact(numbers)
    return F.try_divide(
        F.aggregate(non_null, F.lit(0.0), lambda acc, x: acc + x),
        F.array_size(non_null),
    )


def collect_sorted_structs(*fields: Column | str) -> Column:
    """Aggregate ``fields`` into an ascending array of structs, nulls first. Use only for groups of bounded size."""
    return F.sort_array(F.collect_list(F.struct(*fields)))


def count_below(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements less than ``value`` in an ascending array of length ``size``, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    steps = F.lit([1 << power for power in reversed(range(max(1, size.bit_length())))])
    return F.aggregate(steps, F.lit(0), advance)
