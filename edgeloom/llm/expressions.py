"""Text and array column expressions shared by several operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize a text into an array of words, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if the body uses it in a higher-order function."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def record(**fields: Column) -> Column:
    """Build a struct from the given fields, preserving their order."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def split_runs(
    items: Column, is_run_start: Callable[[Column, Column], Column]
) -> Column:
    """Split an array into runs, starting a new run at each item where ``is_run_start(previous, item)`` is true."""

    def slice_runs(items: Column, starts: Column) -> Column:
        def slice_run(start: Column, run_index: Column) -> Column:
            return F.slice(
                items,
                start + 1,
                F.coalesce(F.get(starts, run_index + 1), F.size(items)) - start,
            )

        return F.transform(starts, slice_run)

    def split(items: Column) -> Column:
        starts = F.filter(
            index_range(F.size(items)),
            lambda i: (i == 0) | is_run_start(F.get(items, i - 1), items[i]),
        )
        return let(starts, lambda starts: slice_runs(items, starts))

    return let(items, split)
