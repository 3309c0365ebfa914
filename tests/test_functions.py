import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from edgeloom.functions.arrays import lookup_by_position, square_elements
from edgeloom.functions.rules import make_typed_udf
from edgeloom.jobs.squares import with_squared_lists, with_squares
from tests.comparison import assert_same_rows
from tests.graphs import table


def test_udfs_on_pandas_input_with_variable_length_lists(spark):
    numbers = pd.DataFrame(
        {"whole": [1, 2, 3], "real": [-1.0, 0.5, 3.0], "many": [[1, 2], [3], []]}
    )
    squares = with_squares(
        spark, numbers, {"whole": "whole_squared", "real": "real_squared"}
    )
    squares = with_squared_lists(
        spark, squares, "many", lambda values: np.array(values, float) ** 2
    ).drop(*numbers)
    assert_same_rows(squares, [(1, None, [1.0, 4.0]), (4, None, [9.0]), (9, None, [])])


def test_udf_returns_null_on_integer_overflow(spark):
    numbers = table(spark, [2**31 - 1, 2**31, -(2**31), -(2**31) - 1, None], "n long")
    int_udf = make_typed_udf(lambda number: number, "int")
    assert_same_rows(
        numbers.select(int_udf("n")),
        [(2**31 - 1,), (None,), (-(2**31),), (None,), (None,)],
    )


def test_udf_distinguishes_null_from_nan(spark):
    repr_udf = make_typed_udf(repr, "string", skip_nulls=False)
    assert_same_rows(
        table(spark, [None, float("nan")], "x double").select(repr_udf("x")),
        [("None",), ("nan",)],
    )


def test_struct_udf_can_return_dicts_tuples_or_rows(spark):
    results = [
        {"id": "a", "n": 1},
        ("b", 2),
        Row(n=3, id="c"),
        {"id": 4, "n": True},
        "no record",
    ]
    struct_udf = make_typed_udf(results.__getitem__, "struct<id: string, n: int>")
    expected = [("a", 1), ("b", 2), ("c", 3), (None, None), None]
    assert [
        row[0] for row in spark.range(5).select(struct_udf("id")).collect()
    ] == expected


def test_rejects_unsupported_udf_return_type(spark):
    with pytest.raises(ValueError, match="cannot return"):
        make_typed_udf(abs, "interval day")


def test_square_elements_in_jvm(spark):
    arrays_df = table(
        spark, [([2, None, -(2**40)],), ([],), (None,)], "numbers array<long>"
    )
    assert_same_rows(
        arrays_df.select(square_elements("numbers")),
        [([4.0, None, 2.0**80],), ([],), (None,)],
    )


def test_out_of_bounds_lookup_returns_null(spark):
    positions = table(spark, [0, 2, 3, -1, 2**32, None], "n long")
    actual = positions.select(lookup_by_position(["x", "y", "z"], F.col("n")))
    assert_same_rows(actual, [("x",), ("z",), (None,), (None,), (None,), (None,)])
