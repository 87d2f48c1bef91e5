"""Wrap user-supplied Python functions as Arrow UDFs.

Values are transferred in Arrow batches. Null inputs return null without calling the function. Functions must be
deterministic, and a module-level function requires its module to be importable on the executors. Prefer
built-in expressions where possible, as they are several times faster.
"""

from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Records = list[dict[str, Any] | None]


def make_text_udf(func: Callable[[str], str | None]) -> Callable[[Column], Column]:
    """Create a string-to-string UDF that calls ``func`` once per distinct value in each batch."""

    @F.arrow_udf("string")
    def apply_to_texts(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        results = pa.array(
            [func(text) for text in encoded.dictionary.to_pylist()], texts.type
        )
        return results.take(encoded.indices)

    return apply_to_texts


def make_records_udf(
    func: Callable[[Records], Records | None], return_type: DataType | str
) -> Callable[[Column], Column]:
    """Create a UDF that maps an array of structs to ``return_type``.

    ``func`` takes and returns a list of dicts, where ``None`` represents a null element.
    """
    spark_type = (
        DataType.fromDDL(return_type) if isinstance(return_type, str) else return_type
    )
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply_to_lists(lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if records is None else func(records)
                for records in lists.to_pylist()
            ],
            arrow_type,
        )

    return apply_to_lists


def make_field_selector(fields: Sequence[str]) -> Callable[[Records], Records]:
    """Create a function for ``make_records_udf`` that selects ``fields`` from each record."""

    def select_fields(records: Records) -> Records:
        return [
            None if record is None else {field: record[field] for field in fields}
            for record in records
        ]

    return select_fields
