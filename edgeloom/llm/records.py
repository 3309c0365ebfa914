"""Store token ids as length-delimited binary records, with an offset index for random access.

An output folder contains ``shard-NNNNNN.rec`` files sorted by ascending ``doc_id``, a Parquet table
``index`` with one row per record, and a table ``shards``, which is written last. The record layout is::

    length    8 bytes         payload length
    checksum  4 bytes         masked CRC-32 of the length
    payload   8 + 1 + 1 + n   doc_id, null flag, bytes per id (2 or 4), token ids
    checksum  4 bytes         masked CRC-32 of the payload

All numbers are little-endian.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeloom.llm.batches import (
    WorkerSingleton,
    lengths_to_offsets,
    split_batch,
    split_text_batches,
)
from edgeloom.llm.documents import Corpus, valid_utf8_text
from edgeloom.llm.tokenizer import TOKEN_ID_DTYPE, TokenizerConfig
from edgeloom.runtime.storage import WorkerFolder, make_new_folder

LABEL_FORMAT = "<q?B"

# Standard CRC masking constant. Masking keeps a checksum reliable over data with embedded checksums.
CRC_MASK_DELTA = 0xA282EAD8

INDEX_SCHEMA = (
    "doc_id long, shard int, offset long, size long, tokens_before long, n_tokens long"
)
SHARD_SCHEMA = "shard int, n_records long, n_tokens long, first_token long"


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def write_records(
    documents: DataFrame,
    folder: str,
    vocabulary: TokenizerConfig = TokenizerConfig(),
    file_system: FileSystem | None = None,
) -> None:
    """Tokenize each row and write it as one record to a new ``folder`` on shared storage.

    Each task writes one ``doc_id`` range. A shard is renamed to its final path only once complete, and task
    retries write identical bytes, so losing an executor only requires rewriting its own shards.

    Null or empty text is encoded as just the end token id. Rows sharing a ``doc_id``, including exact
    duplicates, each get a record, in an order determined by their text; null ids sort last. Other columns
    are not written. Empty input produces a folder with no records.
    """
    spark = documents.sparkSession
    worker_folder = WorkerFolder(spark, folder, file_system)
    encoder = vocabulary.on_workers(spark)
    texts_df = Corpus(documents).rows.select(
        F.col("doc_id").cast("long"), "_doc.version", valid_utf8_text()
    )
    sort_keys = F.asc_nulls_last("doc_id"), "version"
    sorted_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("version")
    )
    make_new_folder(spark, folder)
    sorted_df.mapInArrow(
        partial(_write_shard, folder=worker_folder, encoder=encoder), INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")

    size_aggs = F.count("*").alias("n_records"), F.sum("n_tokens").alias("n_tokens")
    shards_df = (
        spark.read.schema(INDEX_SCHEMA)
        .parquet(f"{folder}/index")
        .groupBy("shard")
        .agg(*size_aggs)
    )
    # An unpartitioned window is safe here because there is only one row per write task.
    first_token = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards_df.withColumn("first_token", first_token).write.parquet(f"{folder}/shards")


def read_records(
    spark: SparkSession,
    folder: str,
    seed: int | None = None,
    file_system: FileSystem | None = None,
) -> DataFrame:
    """Read all records as ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and binary ``ids``.

    If ``seed`` is set, records are returned in a reproducible random order; only the index is shuffled.
    A corrupt record fails the read with :class:`CorruptRecordError`.
    """
    worker_folder = WorkerFolder(spark, folder, file_system)
    shards_df = spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/shards")
    index_df = (
        spark.read.schema(INDEX_SCHEMA)
        .parquet(f"{folder}/index")
        .join(shards_df.select("shard", "first_token"), "shard")
    )
    index_df = index_df.selectExpr(
        "shard", "offset", "size", "first_token + tokens_before AS start"
    )
    sort_keys = (
        ["start"] if seed is None else [F.xxhash64(F.lit(seed), "start"), "start"]
    )
    # Set the partition count explicitly, since the index is tiny compared to the records it points to.
    sorted_index_df = index_df.repartitionByRange(
        max(1, shards_df.count()), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return sorted_index_df.mapInArrow(
        partial(_fetch_records, folder=worker_folder), schema
    )


def masked_crc(data: bytes) -> int:
    """Return the CRC-32 of ``data``, rotated right by 15 bits and offset by a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + CRC_MASK_DELTA) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize a ``doc_id`` and its token ids into one record."""
    bytes_per_id = 2 if ids.max() < 2**16 else 4
    payload = (
        struct.pack(LABEL_FORMAT, doc_id or 0, doc_id is None, bytes_per_id)
        + ids.astype(f"<u{bytes_per_id}").tobytes()
    )
    return _append_checksum(len(payload).to_bytes(8, "little")) + _append_checksum(
        payload
    )


def unframe(record: bytes | memoryview) -> tuple[int | None, np.ndarray]:
    """Validate and deserialize one record into its ``doc_id`` and token ids."""
    header = record[:12]
    payload = record[12:-4]
    checksum = record[-4:]
    if header != _append_checksum(len(payload).to_bytes(8, "little")):
        raise CorruptRecordError(
            "A record's length is damaged, or the record is cut short"
        )
    if int.from_bytes(checksum, "little") != masked_crc(payload):
        raise CorruptRecordError("A record does not match its checksum")
    doc_id, is_null, bytes_per_id = struct.unpack_from(LABEL_FORMAT, payload)
    return None if is_null else doc_id, np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(LABEL_FORMAT)
    )


def _append_checksum(data: bytes) -> bytes:
    return data + masked_crc(data).to_bytes(4, "little")


def _shard_filename(shard: int) -> str:
    return f"shard-{shard:06d}.rec"


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: WorkerFolder, encoder: WorkerSingleton
) -> Iterator[pa.RecordBatch]:
    """Write one partition to a shard file and yield its index rows."""
    text_batches = split_text_batches(batches)
    if (first_batch := next(text_batches, None)) is None:
        return
    (file_system, path), shard, tokens_written = (
        folder.open(),
        TaskContext.get().partitionId(),
        0,
    )
    temp_path = f"{path}/_attempt-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream:
        for batch in chain([first_batch], text_batches):
            ids, token_offsets = encoder.get().documents(batch["text"])
            records = list(
                map(
                    frame,
                    batch["doc_id"].to_pylist(),
                    np.split(ids, token_offsets[1:-1]),
                )
            )
            byte_offsets = stream.tell() + lengths_to_offsets(
                np.array([*map(len, records)])
            )
            stream.write(b"".join(records))
            location_cols = {
                "shard": np.full(len(batch), shard, np.int32),
                "offset": byte_offsets[:-1],
                "size": np.diff(byte_offsets),
            }
            count_cols = {
                "tokens_before": tokens_written + token_offsets[:-1],
                "n_tokens": np.diff(token_offsets),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **location_cols, **count_cols}
            )
            tokens_written += len(ids)
    file_system.move(temp_path, f"{path}/{_shard_filename(shard)}")


def _fetch_records(
    batches: Iterator[pa.RecordBatch], folder: WorkerFolder
) -> Iterator[pa.RecordBatch]:
    """Read the records referenced by index rows, in batches of bounded byte size."""
    file_system, path = folder.open()
    for index_batch in chain.from_iterable(
        split_batch(batch, batch["size"]) for batch in batches
    ):
        doc_ids, sequences = zip(
            *map(unframe, _read_ranges(file_system, path, index_batch))
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "start": index_batch["start"],
                "n_tokens": pa.array([len(ids) for ids in sequences], pa.int64()),
                "ids": pa.array(
                    [ids.astype(TOKEN_ID_DTYPE).tobytes() for ids in sequences],
                    pa.binary(),
                ),
            }
        )


def _read_ranges(
    file_system: FileSystem, path: str, index_batch: pa.RecordBatch
) -> list[memoryview]:
    """Return the bytes of each record in ``index_batch``, opening each file once and coalescing adjacent reads."""
    shards, offsets, sizes = (
        index_batch[name].to_numpy() for name in ("shard", "offset", "size")
    )
    end_offsets, records = offsets + sizes, {}
    for shard in np.unique(shards):
        rows = np.flatnonzero(shards == shard)
        with file_system.open_input_file(f"{path}/{_shard_filename(shard)}") as file:
            for contiguous_rows in np.split(
                rows, np.flatnonzero(offsets[rows[1:]] != end_offsets[rows[:-1]]) + 1
            ):
                base_offset = offsets[contiguous_rows[0]]
                data = memoryview(
                    file.read_at(
                        end_offsets[contiguous_rows[-1]] - base_offset, base_offset
                    )
                )
                records.update(
                    (
                        row,
                        data[
                            offsets[row] - base_offset : end_offsets[row] - base_offset
                        ],
                    )
                    for row in contiguous_rows
                )
    return [records[row] for row in range(len(index_batch))]
