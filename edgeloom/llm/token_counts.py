"""Token counts per document field or section, computed from a single encoding of the whole document.

Encoding each section separately would count tokens that the model never sees. Instead, the character
spans of the actual tokens are joined to the sections. A document's tokens are already sorted, so the
interval join is a binary search within the task and tokens are never shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import require_columns
from edgeloom.llm.batches import (
    WorkerSingleton,
    flatten_bytes,
    offsets_to_segment_ids,
    lengths_to_offsets,
    split_text_batches,
)
from edgeloom.llm.documents import valid_utf8_text
from edgeloom.llm.expressions import record
from edgeloom.llm.tokenizer import TokenizerConfig

SECTIONS_TYPE = "array<struct<name: string, start: long, end: long>>"
TOKEN_COUNT_SCHEMA = (
    "doc_id long, section int, name string, start long, end long, "
    "n_tokens long, token_share double, n_crossing int, doc_tokens long"
)

# Whether a token that crosses a boundary is counted before it, given the fraction of its characters before it.
BOUNDARY_RULES = {
    "first_character": lambda fraction: fraction > 0,
    "midpoint": lambda fraction: fraction >= 0.5,
    "last_character": lambda fraction: fraction >= 1,
}


def count_tokens(
    documents: DataFrame,
    sections: Column | str = "lines",
    rule: str = "midpoint",
    vocabulary: TokenizerConfig = TokenizerConfig(),
) -> DataFrame:
    """Return one row per document section with its token counts.

    ``sections`` is either an array column of (name, start, end) with zero-based, end-exclusive character
    offsets, or the name of a built-in splitter. 'lines' yields a ``title`` followed by ``paragraph``s, each
    including its line feed. 'sentences' also splits after the space that follows a period, question mark
    or exclamation mark, so the boundary falls inside the next word's token. ``rule`` assigns a token that
    crosses a boundary to the section containing its ``first_character``, ``last_character`` or ``midpoint``
    (the earlier section on a tie), so the counts of sections that partition a text sum to its total.

    The output columns are ``doc_id``, ``section`` (zero-based), ``name``, ``start``, ``end``, ``n_tokens``
    (according to ``rule``), ``token_share`` (crossing tokens prorated by character), ``n_crossing`` (tokens
    that cross the section's boundaries) and ``doc_tokens``. The end-of-document token is not counted.

    Sections may overlap or leave gaps. Their bounds are clipped to the text, a null bound defaults to the
    start or end of the text, and a row without sections gets one unnamed section covering its whole text.
    Null texts are treated as empty. Every row is counted regardless of its id, other columns are dropped,
    and empty input yields empty output.
    """
    require_columns(documents, "documents", "doc_id", "text")
    if rule not in BOUNDARY_RULES:
        raise ValueError(f"The rule must be one of {', '.join(BOUNDARY_RULES)}")
    columns = [F.col("doc_id").cast("long"), valid_utf8_text()]
    if isinstance(sections, Column):
        default_sections = F.array(F.lit(None)).cast(SECTIONS_TYPE)
        columns.append(
            F.when(F.size(sections) > 0, sections.cast(SECTIONS_TYPE))
            .otherwise(default_sections)
            .alias("sections")
        )
        get_sections = _get_explicit_sections
    elif not (
        get_sections := {
            "lines": _get_line_sections,
            "sentences": _get_sentence_sections,
        }.get(sections)
    ):
        raise ValueError("The sections must be 'lines', 'sentences' or a Column")
    encoder = vocabulary.on_workers(documents.sparkSession)
    attribute_tokens = partial(
        _attribute_tokens_to_sections,
        cut=get_sections,
        encoder=encoder,
        rule=BOUNDARY_RULES[rule],
    )
    return documents.select(*columns).mapInArrow(attribute_tokens, TOKEN_COUNT_SCHEMA)


def count_field_tokens(
    records: DataFrame, fields: Sequence[str], separator: str = "\n", **options
) -> DataFrame:
    """Run :func:`count_tokens` on text columns concatenated with ``separator``, with one section per field.

    Each separator belongs to the preceding field. A null field is treated as empty and keeps its separator.
    Other columns are dropped, and empty input yields empty output.
    """
    parts = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in fields]
    parts = [*(F.concat(part, F.lit(separator)) for part in parts[:-1]), parts[-1]]
    offsets = list(accumulate(map(F.length, parts), initial=F.lit(0)))
    spans = [
        record(name=F.lit(name), start=start, end=end)
        for name, start, end in zip(fields, offsets, offsets[1:])
    ]
    documents = records.select(
        "doc_id", F.concat(*parts).alias("text"), F.array(*spans).alias("fields")
    )
    return count_tokens(documents, F.col("fields"), **options)


def _attribute_tokens_to_sections(
    batches: Iterator[pa.RecordBatch],
    cut: Callable,
    encoder: WorkerSingleton,
    rule: Callable,
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        char_offsets = lengths_to_offsets(pc.utf8_length(batch["text"]).to_numpy())
        section_offsets, names, starts, ends = cut(batch)
        rows = offsets_to_segment_ids(section_offsets)
        text_lengths = np.diff(char_offsets)[rows]
        starts = np.clip(starts, 0, text_lengths)
        ends = np.clip(ends, starts, text_lengths)

        token_starts, token_ends, token_offsets = encoder.get().spans(batch["text"])
        full_counts, fractions = _count_tokens_before(
            char_offsets[rows] + np.array([starts, ends]), token_starts, token_ends
        )
        is_crossing = fractions > 0
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "section": (np.arange(len(rows)) - section_offsets[rows]).astype(
                    np.int32
                ),
                "name": names,
                "start": starts,
                "end": ends,
                "n_tokens": np.diff(full_counts + rule(fractions), axis=0)[0],
                "token_share": full_counts[1]
                - full_counts[0]
                + (fractions[1] - fractions[0]),
                "n_crossing": (
                    is_crossing.sum(0)
                    - (is_crossing.all(0) & (full_counts[0] == full_counts[1]))
                ).astype(np.int32),
                "doc_tokens": np.diff(token_offsets)[rows],
            }
        )


def _count_tokens_before(
    boundaries: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of complete tokens before each boundary, and the fraction of the next token before it."""
    full_counts = np.searchsorted(ends, boundaries, side="right")
    sentinel = boundaries.max()
    next_start = np.append(starts, sentinel)[full_counts]
    next_end = np.append(ends, sentinel)[full_counts]
    return full_counts, np.maximum(boundaries - next_start, 0) / np.maximum(
        next_end - next_start, 1
    )


def _get_explicit_sections(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    names, starts, ends = batch["sections"].flatten().flatten()
    section_offsets = lengths_to_offsets(batch["sections"].value_lengths().to_numpy())
    return (
        section_offsets,
        names,
        starts.fill_null(0).to_numpy(),
        ends.fill_null(2**62).to_numpy(),
    )


def _get_line_sections(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    lines = pc.split_pattern(batch["text"], "\n")
    section_offsets = lengths_to_offsets(lines.value_lengths().to_numpy())
    char_offsets = lengths_to_offsets(pc.utf8_length(lines.flatten()).to_numpy() + 1)
    first_lines = section_offsets[offsets_to_segment_ids(section_offsets)]
    names = pc.if_else(first_lines == np.arange(len(first_lines)), "title", "paragraph")
    return (
        section_offsets,
        names,
        char_offsets[:-1] - char_offsets[first_lines],
        char_offsets[1:] - char_offsets[first_lines],
    )


def _get_sentence_sections(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    data, text_offsets = flatten_bytes(batch["text"])
    is_boundary = np.append(False, data == ord("\n"))
    is_boundary[2:] |= (
        (data[1:] == ord(" "))
        & np.isin(data[:-1], list(b".?!"))
        & ~_positions_to_mask(text_offsets, len(data))[1:-1]
    )
    is_boundary[text_offsets] = False
    boundaries = np.flatnonzero(is_boundary)
    boundary_offsets = np.searchsorted(boundaries, text_offsets)
    section_offsets = boundary_offsets + np.arange(len(boundary_offsets))
    starts = np.insert(boundaries, boundary_offsets[:-1], text_offsets[:-1])
    ends = np.insert(boundaries, boundary_offsets[1:], text_offsets[1:])

    # Convert byte offsets to character offsets by subtracting the number of preceding UTF-8 continuation bytes.
    byte_offsets = np.array(
        [starts, ends, text_offsets[offsets_to_segment_ids(section_offsets)]]
    )
    starts, ends, text_starts = byte_offsets - np.searchsorted(
        np.flatnonzero(data & 0xC0 == 0x80), byte_offsets
    )
    return (
        section_offsets,
        pa.repeat("sentence", len(starts)),
        starts - text_starts,
        ends - text_starts,
    )


def _positions_to_mask(positions: np.ndarray, max_position: int) -> np.ndarray:
    mask = np.zeros(max_position + 1, bool)
    mask[positions] = True
    return mask
