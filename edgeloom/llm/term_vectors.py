"""Sparse vector representations of texts, indexed by term id."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.batches import (
    to_binary_array,
    flatten_bytes,
    offsets_to_segment_ids,
    lengths_to_offsets,
    expand_ranges,
)

# A term is a run of ASCII letters, digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# A vector is stored in two DataFrame columns: its term ids in ascending order, and their counts.
VECTOR_SCHEMA = "terms array<int>, counts array<int>"

# Lowercases A-Z, keeps all other term bytes, and maps delimiter bytes to 0.
TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte) in string.ascii_letters + string.digits else 0
    for byte in range(256)
).lower()


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the ASCII-lowercased terms of all texts, and the row index of each term."""
    data, offsets = flatten_bytes(texts)
    normalized = np.frombuffer(
        data.tobytes().translate(TERM_TRANSLATION_TABLE), np.uint8
    )
    is_term_byte = normalized != 0
    follows_boundary = np.append(True, ~is_term_byte)
    follows_boundary[offsets] = True
    is_start = is_term_byte & follows_boundary[:-1]
    term_bytes = normalized[is_term_byte]
    terms = to_binary_array(
        term_bytes, np.append(np.flatnonzero(is_start[is_term_byte]), len(term_bytes))
    )
    return terms.view(pa.string()), offsets_to_segment_ids(
        np.searchsorted(np.flatnonzero(is_start), offsets)
    )


def compute_document_frequencies(
    vectors: DataFrame, vocabulary_size: int
) -> np.ndarray:
    """Count the ``vectors`` that contain each term. Collects one count per term to the driver."""
    term_counts = (
        vectors.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    frequencies = np.zeros(vocabulary_size, np.int64)
    frequencies[term_counts["term"].to_numpy()] = term_counts["count"].to_numpy()
    return frequencies


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors in CSR format: row offsets (``bounds``), ``terms`` sorted within each row, and their ``values``."""

    bounds: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def counted(cls, num_rows: int, rows: np.ndarray, terms: np.ndarray) -> Self:
        """Build ``num_rows`` count vectors from (row, term) occurrences, ignoring negative term ids."""
        is_known = terms >= 0
        keys, counts = np.unique(
            rows[is_known] << 32 | terms[is_known], return_counts=True
        )
        return cls(
            np.searchsorted(keys, np.arange(num_rows + 1) << 32),
            keys & 0xFFFFFFFF,
            counts,
        )

    @classmethod
    def read(cls, batch: pa.RecordBatch | pa.Table) -> Self:
        """Read vectors from the Arrow columns produced by :meth:`columns`."""
        terms, counts = (
            pa.chunked_array(batch[name]).combine_chunks()
            for name in ("terms", "counts")
        )
        offsets = lengths_to_offsets(terms.value_lengths().to_numpy())
        return cls(
            offsets,
            terms.flatten().to_numpy().astype(np.int64),
            counts.flatten().to_numpy(),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def rows(self) -> np.ndarray:
        """The row index of each entry."""
        return offsets_to_segment_ids(self.bounds)

    def columns(self) -> dict[str, pa.Array]:
        flat_columns = {"terms": self.terms, "counts": self.values}
        offsets = self.bounds.astype(np.int32)
        return {
            name: pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for name, values in flat_columns.items()
        }

    def take(self, rows: np.ndarray | slice) -> Self:
        """Select rows by index, in the given order."""
        starts = self.bounds[:-1][rows]
        ends = self.bounds[1:][rows]
        _, entry_indices = expand_ranges(starts, ends)
        return type(self)(
            lengths_to_offsets(ends - starts),
            self.terms[entry_indices],
            self.values[entry_indices],
        )

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row index of each distinct vector, and the inverse mapping from rows to distinct vectors."""
        terms = to_binary_array(self.terms, self.bounds)
        values = to_binary_array(self.values, self.bounds)
        inverse = (
            pc.binary_join_element_wise(terms, values, b"")
            .dictionary_encode()
            .indices.to_numpy()
        )
        return np.unique(inverse, return_index=True)[1], inverse

    def restricted(self, terms: np.ndarray) -> Self:
        """Restrict each row to ``terms``, remapping each term id to its index in that array."""
        id_map = np.full(max(self.terms.max(initial=0), terms.max(initial=0)) + 1, -1)
        id_map[terms] = np.arange(len(terms))
        remapped_terms = id_map[self.terms]
        selected = np.flatnonzero(remapped_terms >= 0)
        order = selected[
            np.argsort(self.rows[selected] << 32 | remapped_terms[selected])
        ]
        return type(self)(
            np.searchsorted(selected, self.bounds),
            remapped_terms[order],
            self.values[order],
        )
