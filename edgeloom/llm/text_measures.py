"""Text quality metrics, defined as per-document column expressions. None of them requires a shuffle."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from edgeloom.llm.expressions import WORD_PATTERN, index_range, let, record

Measure = Callable[["Document"], Column]

REPEAT_WINDOW = 3
POSITION_MASK = 2**31 - 1


@dataclass(frozen=True)
class Document:
    """A text and its words. ``document[measure]`` computes a measure, or reuses the precomputed one in ``known``."""

    text: Column
    words: Column
    known: Mapping[Measure, Column] = field(default_factory=dict)

    def __getitem__(self, measure: Measure) -> Column:
        return (
            self.known[measure] if measure in self.known else measure(self).cast("long")
        )


def n_words(document: Document) -> Column:
    """Count words, delimited by ASCII whitespace."""
    return F.size(document.words)


def word_chars(document: Document) -> Column:
    """Count the code points in all words."""
    return F.length(F.concat_ws("", document.words))


def n_symbols(document: Document) -> Column:
    """Count symbols that are common in markup and spam but rare in prose."""
    return F.regexp_count(document.text, F.lit("[#*$%&|<>]"))


def n_capital_runs(document: Document) -> Column:
    """Count runs of two or more uppercase letters."""
    return F.regexp_count(document.text, F.lit(r"\p{Lu}\p{Lu}+"))


def n_letter_words(document: Document) -> Column:
    """Count words that contain at least one letter."""
    return F.regexp_count(document.text, F.lit(r"\p{L}\S*"))


def n_lines(document: Document) -> Column:
    """Count non-blank lines."""
    return F.size(_non_blank_lines(document))


def n_dup_lines(document: Document) -> Column:
    """Count non-blank lines that duplicate an earlier line."""
    return let(
        _non_blank_lines(document),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def n_repeat_words(document: Document) -> Column:
    """Count words covered by a trigram that occurs more than once, including its first occurrence.

    Each trigram is packed into an integer with its hash in the high bits and its position in the low bits.
    Sorting these yields a small set of candidate duplicates, and only those are compared word by word.
    """

    def get_ngram(position: Column) -> list[Column]:
        return [document.words[position + offset] for offset in range(REPEAT_WINDOW)]

    positions = index_range(F.size(document.words) - (REPEAT_WINDOW - 1))
    packed_hashes = F.transform(
        positions,
        lambda position: F.xxhash64(*get_ngram(position)).bitwiseAND(~POSITION_MASK)
        + position,
    )
    candidate_positions = F.transform(
        _filter_duplicate_entries(
            packed_hashes, lambda entry: entry.bitwiseAND(~POSITION_MASK)
        ),
        lambda entry: entry.bitwiseAND(POSITION_MASK).cast("int"),
    )
    candidate_ngrams = F.transform(
        candidate_positions,
        lambda position: record(
            words=F.concat_ws(" ", *get_ngram(position)), at=position
        ),
    )
    repeated_ngrams = _filter_duplicate_entries(
        candidate_ngrams, lambda entry: entry["words"]
    )
    covered_positions = F.transform(
        repeated_ngrams,
        lambda entry: F.sequence(entry["at"], entry["at"] + (REPEAT_WINDOW - 1)),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _non_blank_lines(document: Document) -> Column:
    return F.filter(F.split(document.text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose ``key`` occurs more than once. ``key`` must be the entries' leading sort key."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return key(entry).isin(
                key(F.get(sorted_entries, index - 1)),
                key(F.get(sorted_entries, index + 1)),
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), keep_duplicates)
