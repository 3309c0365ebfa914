"""Inverted index from token ID pairs to the documents that link them, stored as compressed bitmaps.

Each document is identified by a ``slot`` within a ``block``. A posting covers one pair in one block and is
bit-sliced: bit plane k marks the documents whose link count for that pair has bit k set. Only nonzero
64-bit ``words`` are stored, each with a ``cell`` that encodes its word index and bit plane.
Based on O'Neil and Quass, "Improved query performance with variant indexes", 1997.

Blocks contain disjoint sets of documents, so their counts are additive and no single task has to hold
the full bitmap of a pair that occurs in every document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import require_columns
from edgeloom.llm.batches import (
    to_binary_array,
    flatten_bytes,
    offsets_to_segment_ids,
    slice_by_size,
)
from edgeloom.runtime.snapshots import materialize
from edgeloom.sources.versioned_store import StoredIndex

PAIR_KEY_COLUMNS = ["a_id", "b_id"]
DOCUMENT_KEY_COLUMNS = ["block", "slot"]
POSTING_SCHEMA = "a_id int, b_id int, cells binary, words binary"

# A link's sort key packs both token IDs and the slot into one integer. A cell packs the word index, then the bit plane.
ID_BITS = 23
SLOT_BITS = 16
WORD_BITS = 6
PLANE_BITS = 5
DOCUMENTS_PER_BLOCK = 1 << SLOT_BITS

# Broadcast the weights for up to this many pairs to avoid shuffling the postings.
MAX_BROADCAST_PAIRS = 2_000_000
# Approximate number of bitmap bytes decoded into rows at a time.
DECODED_BYTES = 1 << 17


@dataclass(frozen=True)
class PairIndex(StoredIndex):
    """Token pair index holding ``documents``, keyed by ``block`` and ``slot``, and the ``postings`` for each block."""

    KIND = "token pair index"
    documents: DataFrame
    postings: DataFrame

    def pair_counts(self) -> DataFrame:
        """Return the document count (``n_documents``) and total link count (``n_links``) per ``a_id`` and ``b_id``."""
        schema = "a_id int, b_id int, n_documents long, n_links long"
        block_counts_df = self.postings.drop("block").mapInArrow(_count, schema)
        return block_counts_df.groupBy(PAIR_KEY_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in ("n_documents", "n_links"))
        )

    def holders(self, pairs_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``n_links`` for every document that links an (``a_id``, ``b_id``) pair in ``pairs_df``.

        Only the bitmaps of the requested pairs are decoded. Null, unknown and duplicate pairs add no rows.
        """
        require_columns(pairs_df, "pairs", *PAIR_KEY_COLUMNS)
        matched_postings_df = self.postings.join(
            pairs_df.select(PAIR_KEY_COLUMNS).distinct(), PAIR_KEY_COLUMNS, "left_semi"
        )
        decoded_df = matched_postings_df.mapInArrow(
            _decode_postings, "a_id int, b_id int, block long, slot long, n_links long"
        )
        return decoded_df.join(
            self.documents.select(*DOCUMENT_KEY_COLUMNS, "doc_id"), DOCUMENT_KEY_COLUMNS
        ).select(*PAIR_KEY_COLUMNS, "doc_id", "n_links")

    def scores(self, weights_df: DataFrame) -> DataFrame:
        """Sum each integer weight column over every document's links. ``weights_df`` must have one row per pair."""
        names = [name for name in weights_df.columns if name not in PAIR_KEY_COLUMNS]
        weights_snapshot = materialize(
            weights_df.select(
                *PAIR_KEY_COLUMNS, *(F.col(name).cast("long") for name in names)
            ).fillna(0)
        )
        if weights_snapshot.rows <= MAX_BROADCAST_PAIRS:
            weighted_df = self.postings.join(
                F.broadcast(weights_snapshot.frame), PAIR_KEY_COLUMNS
            )
        else:
            weighted_df = (
                self.postings.join(weights_snapshot.frame, PAIR_KEY_COLUMNS)
                .repartition("block")
                .sortWithinPartitions("block")
            )
        schema = ", ".join(f"{name} long" for name in (*DOCUMENT_KEY_COLUMNS, *names))
        partial_sums_df = weighted_df.drop(*PAIR_KEY_COLUMNS).mapInArrow(
            partial(_score_postings, names=names), schema
        )
        totals_df = partial_sums_df.groupBy(DOCUMENT_KEY_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in names)
        )
        return (
            self.documents.join(totals_df, DOCUMENT_KEY_COLUMNS, "left")
            .fillna(0, names)
            .drop(*DOCUMENT_KEY_COLUMNS)
        )


def build_postings(
    a_ids: np.ndarray, b_ids: np.ndarray, link_counts: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Build the postings for one block from the token IDs of its links and the link count of each document."""
    slots = np.repeat(np.arange(len(link_counts), dtype=np.int32), link_counts)
    link_keys = (a_ids.astype(np.int64) << ID_BITS | b_ids) << SLOT_BITS | slots
    keys, key_counts = np.unique(link_keys, return_counts=True)
    cells = [np.empty(0, np.int64)]
    words = [np.empty(0, np.int64)]
    for plane in range(int(key_counts.max(initial=0)).bit_length()):
        plane_keys = keys[key_counts & 1 > 0]
        run_starts = _find_run_starts(plane_keys >> WORD_BITS)
        cells.append(plane_keys[run_starts] >> WORD_BITS << PLANE_BITS | plane)
        words.append(
            np.bitwise_or.reduceat(1 << _low_bits(plane_keys, WORD_BITS), run_starts)
        )
        keys = keys[key_counts > 1]
        key_counts = key_counts[key_counts > 1] >> 1

    cells = np.concatenate(cells)
    words = np.concatenate(words)
    order = np.argsort(cells, kind="stable")
    cell_bits = SLOT_BITS - WORD_BITS + PLANE_BITS
    pair_keys = cells[order] >> cell_bits
    run_starts = _find_run_starts(pair_keys)
    offsets = np.append(run_starts, len(pair_keys))
    return {
        "a_id": (pair_keys[run_starts] >> ID_BITS).astype(np.int32),
        "b_id": _low_bits(pair_keys[run_starts], ID_BITS).astype(np.int32),
        "cells": to_binary_array(
            _low_bits(cells[order], cell_bits).astype("<u2"), offsets
        ),
        "words": to_binary_array(words[order].astype("<u8"), offsets),
    }


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count documents and links per posting. ORing the planes gives its documents; each bit in plane k is 2^k links."""
    for batch in batches:
        posting_indices, word_indices, planes, words = _unpack_postings(batch)
        run_starts = _find_run_starts(posting_indices << SLOT_BITS | word_indices)
        doc_counts = np.bitwise_count(np.bitwise_or.reduceat(words, run_starts)).astype(
            np.int64
        )
        counts = {
            "n_documents": np.add.reduceat(
                doc_counts, _find_run_starts(posting_indices[run_starts])
            ),
            "n_links": np.add.reduceat(
                np.bitwise_count(words).astype(np.int64) << planes,
                _find_run_starts(posting_indices),
            ),
        }
        yield pa.record_batch({name: batch[name] for name in PAIR_KEY_COLUMNS} | counts)


def _decode_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand each posting to one row per document, reconstructing its link count from the bit planes."""
    for input_batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(input_batch["words"]).to_numpy(), DECODED_BYTES
        ):
            batch = input_batch[row_slice]
            posting_indices, word_indices, planes, words = _unpack_postings(batch)
            set_bits = np.flatnonzero(
                np.unpackbits(words.view(np.uint8), bitorder="little")
            )
            bit_to_word = set_bits >> WORD_BITS
            keys = (
                posting_indices[bit_to_word] << SLOT_BITS
                | word_indices[bit_to_word] << WORD_BITS
                | _low_bits(set_bits, WORD_BITS)
            )
            order = np.argsort(keys)
            run_starts = _find_run_starts(keys[order])
            unique_keys = keys[order[run_starts]]
            counts = {
                "slot": _low_bits(unique_keys, SLOT_BITS),
                "n_links": np.add.reduceat(1 << planes[bit_to_word[order]], run_starts),
            }
            yield pa.record_batch(
                {
                    name: batch[name].take(unique_keys >> SLOT_BITS)
                    for name in (*PAIR_KEY_COLUMNS, "block")
                }
                | counts
            )


def _score_postings(
    batches: Iterator[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Accumulate posting weights per document. A batch spans few blocks, so it yields few partial sums."""
    for batch in batches:
        posting_indices, word_indices, planes, words = _unpack_postings(batch)
        blocks, block_indices = np.unique(
            batch["block"].to_numpy(), return_inverse=True
        )
        encoded_keys = pa.array(
            block_indices[posting_indices] << SLOT_BITS | word_indices
        ).dictionary_encode()
        base_offsets = encoded_keys.indices.to_numpy().astype(np.int64) << WORD_BITS
        weights = np.array(
            [batch[name].to_numpy()[posting_indices] << planes for name in names]
        )
        totals = np.zeros(
            (len(names), len(encoded_keys.dictionary) << WORD_BITS), np.int64
        )
        while len(words):
            lowest_bit_indices = base_offsets + np.bitwise_count(~words & (words - 1))
            for total, weight in zip(totals, weights):
                np.add.at(total, lowest_bit_indices, weight)
            words = words & (words - 1)
            remaining = np.flatnonzero(words)
            words = words[remaining]
            base_offsets = base_offsets[remaining]
            weights = weights.take(remaining, axis=1)
        scored_indices = np.flatnonzero(totals.any(axis=0))
        keys = encoded_keys.dictionary.to_numpy()[scored_indices >> WORD_BITS]
        slots = _low_bits(keys, SLOT_BITS) << WORD_BITS | _low_bits(
            scored_indices, WORD_BITS
        )
        yield pa.record_batch(
            [blocks[keys >> SLOT_BITS], slots, *totals[:, scored_indices]],
            [*DOCUMENT_KEY_COLUMNS, *names],
        )


def _unpack_postings(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the posting row index, word index, bit plane and value of every bitmap word in the batch."""
    cell_bytes, byte_offsets = flatten_bytes(batch["cells"])
    cells = cell_bytes.view("<u2").astype(np.int64)
    return (
        offsets_to_segment_ids(byte_offsets // 2),
        cells >> PLANE_BITS,
        _low_bits(cells, PLANE_BITS),
        flatten_bytes(batch["words"])[0].view("<u8"),
    )


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))


def _low_bits(values: np.ndarray, num_bits: int) -> np.ndarray:
    return values & ((1 << num_bits) - 1)
