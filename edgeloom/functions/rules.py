"""Arrow UDFs that apply user-defined Python functions and enforce a declared return type.

Rows are sent to Python in Arrow batches, and the function receives native values: ``int``, ``float``,
``str``, ``list``, ``dict`` for a struct and ``None`` for null. A result that has the wrong type or is
out of range becomes null. Standard Spark UDFs would round, overflow or fail instead, depending on
the session configuration.
"""

import datetime
from collections.abc import Callable, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_type

INTEGER_BITS = {ByteType: 8, ShortType: 16, IntegerType: 32, LongType: 64}
PYTHON_TYPES = {
    BooleanType: bool,
    FloatType: float,
    DoubleType: float,
    StringType: str,
    BinaryType: bytes,
    DateType: datetime.date,
    TimestampNTZType: datetime.datetime,
}


def make_typed_udf(
    rule: Callable, result_type: DataType | str, *, skip_nulls: bool = True
) -> Callable[..., Column]:
    """Wrap a scalar Python function as an Arrow UDF that validates results against ``result_type``.

    With ``skip_nulls``, any null argument yields null without calling ``rule``. An exception in ``rule`` fails the job.
    """
    data_type = (
        DataType.fromDDL(result_type) if isinstance(result_type, str) else result_type
    )
    validate = _make_type_validator(data_type)
    arrow_type = to_arrow_type(data_type)

    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns))
        return pa.array(
            [
                None if skip_nulls and None in row else validate(rule(*row))
                for row in rows
            ],
            arrow_type,
        )

    return F.arrow_udf(apply, data_type)


def _make_type_validator(data_type: DataType) -> Callable[[Any], Any]:
    """Build a validator that returns values matching ``data_type`` and maps all others to None."""
    if isinstance(data_type, ArrayType):
        validate_element = _make_type_validator(data_type.elementType)
        return lambda value: (
            list(map(validate_element, value))
            if isinstance(value, list | tuple | np.ndarray)
            else None
        )
    if isinstance(data_type, StructType):
        return _make_struct_validator(
            {field.name: _make_type_validator(field.dataType) for field in data_type}
        )

    bits = INTEGER_BITS.get(type(data_type))
    expected_type = int if bits else PYTHON_TYPES.get(type(data_type))
    if expected_type is None:
        raise ValueError(f"A rule cannot return {data_type.simpleString()}")
    valid_range = range(-(2 ** (bits - 1)), 2 ** (bits - 1)) if bits else None

    def validate(value: Any) -> Any:
        value = value.item() if isinstance(value, np.generic) else value
        return (
            value
            if type(value) is expected_type
            and (valid_range is None or value in valid_range)
            else None
        )

    return validate


def _make_struct_validator(
    validators: Mapping[str, Callable[[Any], Any]],
) -> Callable[[Any], Any]:
    def validate(value: Any) -> dict | None:
        if isinstance(value, Row) and hasattr(value, "__fields__"):
            value = value.asDict()
        elif isinstance(value, tuple) and len(value) == len(validators):
            value = dict(zip(validators, value))
        return (
            {name: validator(value.get(name)) for name, validator in validators.items()}
            if isinstance(value, dict)
            else None
        )

    return validate
