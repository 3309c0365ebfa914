"""Pack tokenized documents into as few training sequences as possible, splitting only those that are too long."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.batches import (
    WorkerSingleton,
    to_binary_array,
    offsets_to_segment_ids,
    lengths_to_offsets,
    split_text_batches,
)
from edgeloom.llm.bins import pack_best_fit, consolidate_bins
from edgeloom.llm.documents import Corpus, valid_utf8_text
from edgeloom.llm.tokenizer import TokenizerConfig
from edgeloom.operators.ordering import with_row_number
from edgeloom.operators.tables import union_by_name
from edgeloom.runtime.snapshots import materialize, scoped

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
PLACEMENT_SCHEMA = (
    "serial long, place long, length long, bin long, offset long, is_full boolean"
)

# Underfull bins are repartitioned for another pass if the last pass filled or emptied at least this fraction of them.
MIN_GAIN = 0.1


@scoped
def pack_documents(
    documents: DataFrame,
    capacity: int = 1024,
    vocabulary: TokenizerConfig = TokenizerConfig(),
    group_size: int = 50_000,
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence of at most ``capacity`` tokens.

    The columns are ``doc_id``, ``piece`` (0-based), ``start`` (token offset within the document), ``length``,
    the binary ``ids``, ``sequence_id`` and ``offset`` (pieces are contiguous from 0). Only documents longer
    than ``capacity`` are split: the first piece holds the remainder, and every other piece fills a sequence.

    Pieces shorter than ``capacity`` are partitioned into groups of about ``group_size``. Each task receives only
    the lengths for one group, applies best-fit bin packing, and empties more bins by swapping pieces
    (:func:`bins.consolidate_bins`). Underfull bins from all groups are then repartitioned for further swaps,
    as long as each pass fills or empties at least 10% of them. Which pieces share a sequence is independent
    of row order and file layout.

    Null or empty text is encoded as just the end-of-sequence token. Every row is packed, including duplicates
    and rows with a null ID. Other columns are dropped. Empty input returns an empty result.
    """
    if capacity < 1:
        raise ValueError("A sequence must have room for at least one id")
    encoder = vocabulary.on_workers(documents.sparkSession)
    texts_df = Corpus(documents).rows.select(
        F.col("doc_id").cast("long"), valid_utf8_text()
    )
    pieces_df = texts_df.mapInArrow(
        partial(_split_into_pieces, encoder=encoder, capacity=capacity), PIECE_SCHEMA
    )
    is_short = F.col("length") < capacity
    # Materialize the generated IDs before using them so that retried tasks see the same values.
    pieces_df = pieces_df.withColumns(
        {"serial": F.monotonically_increasing_id(), "digest": F.crc32("ids")}
    )
    snapshot = materialize(pieces_df, F.count_if(is_short).alias("short"))

    short_df = snapshot.frame.where(is_short)
    # Pieces are ranked by length and assigned round-robin, so all groups get the same length distribution.
    ranked_df = with_row_number(short_df.drop("ids"), ["length", "doc_id", "digest"])
    placements_df = _assign_bins(
        ranked_df.select("serial", "place", "length"),
        snapshot.metrics["short"],
        capacity,
        group_size,
    )
    full_length_df = snapshot.frame.where(~is_short).selectExpr(
        "*", "2 * serial + 1 AS sequence_id", "0L AS offset"
    )
    packed_df = short_df.join(
        placements_df.selectExpr("serial", "2 * bin AS sequence_id", "offset"), "serial"
    )
    return full_length_df.unionByName(packed_df).drop("serial", "digest")


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its binary ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces.

    Null ``doc_id`` values are preserved in ``doc_ids``. Other columns are dropped. Empty input returns an empty result.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences_df.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _assign_bins(
    pieces_df: DataFrame, count: int, capacity: int, group_size: int
) -> DataFrame:
    """Assign a ``bin`` and ``offset`` to each of the ``count`` pieces. A bin's ID is the ``place`` of its first piece."""
    pending_df = pieces_df
    partition_key = F.col("place")
    full_bin_dfs = []
    open_bins = math.inf
    while True:
        num_groups = max(1, math.ceil(count / group_size))
        partitioned_df = pending_df.withColumn(
            "group", F.pmod(partition_key, F.lit(num_groups)).cast("int")
        ).repartitionById(num_groups, "group")
        placements = materialize(
            partitioned_df.groupBy("group").applyInArrow(
                lambda group: _place(group, capacity), PLACEMENT_SCHEMA
            ),
            F.expr("count_if(offset = 0 AND NOT is_full) AS open_bins"),
            F.expr("count_if(NOT is_full) AS open_pieces"),
        )
        if (
            num_groups == 1
            or placements.metrics["open_bins"] > (1 - MIN_GAIN) * open_bins
        ):
            return union_by_name(*full_bin_dfs, placements.frame)
        full_bin_dfs.append(placements.frame.where("is_full"))
        pending_df = placements.frame.where("NOT is_full")
        partition_key = F.xxhash64("bin", F.lit(len(full_bin_dfs)))
        count = placements.metrics["open_pieces"]
        open_bins = placements.metrics["open_bins"]


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], encoder: WorkerSingleton, capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        token_ids, doc_offsets = encoder.get().documents(batch["text"])
        first_piece_indices = lengths_to_offsets(-(-np.diff(doc_offsets) // capacity))
        doc_indices = offsets_to_segment_ids(first_piece_indices)
        piece_indices = np.arange(len(doc_indices))
        piece_offsets = np.append(
            0,
            doc_offsets[doc_indices + 1]
            - (first_piece_indices[doc_indices + 1] - piece_indices - 1) * capacity,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": (piece_indices - first_piece_indices[doc_indices]).astype(
                    np.int32
                ),
                "start": piece_offsets[:-1] - doc_offsets[doc_indices],
                "length": np.diff(piece_offsets),
                "ids": to_binary_array(token_ids, piece_offsets),
            }
        )


def _place(group: pa.Table, capacity: int) -> pa.Table:
    """Pack a group's pieces by length, starting from their existing bins if assigned, otherwise from best fit."""
    if "bin" in group.schema.names:
        initial_bins = (
            group.sort_by("place")
            .group_by("bin", use_threads=False)
            .aggregate([("length", "list")])[1]
            .to_pylist()
        )
    else:
        initial_bins = pack_best_fit(group["length"].to_numpy().tolist(), capacity)
    bins = consolidate_bins(initial_bins, capacity)
    lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_offsets = lengths_to_offsets(np.array([*map(len, bins)]))
    # Sorting by place also sorts by length, so the n-th smallest length belongs to the n-th piece.
    pieces = group.sort_by("place").take(np.argsort(np.argsort(lengths, kind="stable")))
    bin_starts = bin_offsets[offsets_to_segment_ids(bin_offsets)]
    bin_ends = bin_offsets[offsets_to_segment_ids(bin_offsets) + 1]
    token_offsets = lengths_to_offsets(lengths)
    return pa.table(
        {
            **{name: pieces[name] for name in ("serial", "place", "length")},
            "bin": pieces["place"].take(bin_starts),
            "offset": token_offsets[:-1] - token_offsets[bin_starts],
            "is_full": token_offsets[bin_ends] - token_offsets[bin_starts] == capacity,
        }
    )
