"""Parse formatted conversations and compute checksums to verify that formatting was lossless."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edgeloom.llm.chat import ChatTemplate, extract_loss_text, parse_turns
from edgeloom.operators.tables import union_by_name
from edgeloom.runtime.skew import skew_safe_join

AUDIT_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")


def audit_conversations(
    parts: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_bytes: int = 128 << 20,
) -> DataFrame:
    """Return one audit row per integer ``conv_id`` in the output of :func:`chat.format_conversations`.

    ``n_turns`` is the number of parsed rows, and ``turns_sha256`` hashes each row's role and text, both
    followed by a line feed. ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans,
    and ``formatted_chars`` is the output length. None of these depend on how a conversation was split.

    Uses only native Spark expressions. Spark cannot hash incrementally, so the job fails rather than collect
    more than ``max_bytes`` of one conversation; :func:`audit_in_streams` has no such limit. Rows with a null
    ``conv_id`` form one conversation, extra columns are ignored, and empty input produces empty output.
    """
    parsed_df = _parse_parts(parts, template)
    multipart_df = parsed_df.where("n_parts > 1").withColumn("key", F.struct("conv_id"))
    sizes_df = multipart_df.groupBy("key").agg(F.sum(F.length("turns")).alias("bytes"))
    error_message = F.format_string(
        f"Conversation %s has over {max_bytes} bytes; use audit_in_streams", "conv_id"
    )
    checked_part = F.when(
        F.col("bytes") <= max_bytes, F.struct("part", "turns", "loss")
    ).otherwise(F.raise_error(error_message))
    grouped = skew_safe_join(multipart_df, sizes_df, "key").groupBy("conv_id")
    grouped = grouped.agg(
        F.sort_array(F.collect_list(checked_part)).alias("own"),
        *(F.sum(n).alias(n) for n in COUNT_COLUMNS),
    )
    concat_exprs = {
        name: F.expr(f"binary(concat_ws('', CAST(own.{name} AS array<string>)))")
        for name in ("turns", "loss")
    }
    conversations_df = union_by_name(
        parsed_df.where("n_parts = 1"), grouped.withColumns(concat_exprs)
    )
    hashed_df = conversations_df.withColumns(
        {f"{name}_sha256": F.sha2(name, 256) for name in concat_exprs}
    )
    return hashed_df.select(StructType.fromDDL(AUDIT_SCHEMA).names)


def audit_in_streams(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute the same audit as :func:`audit_conversations`, without the size limit.

    The parts of each conversation are streamed in order through a single Python worker.
    """
    sorted_df = (
        _parse_parts(parts, template)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return sorted_df.mapInArrow(_digest_parts, AUDIT_SCHEMA)


def _parse_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each part's counts and the bytes it contributes to the two checksums."""
    formatted = F.col("formatted")
    rows = parse_turns(formatted, F.col("open_role"), template)
    parsed_df = parts.withColumns(
        {
            "rows": rows,
            "loss": extract_loss_text(formatted, F.col("loss_spans"), template),
        }
    )
    serialized = F.concat_ws(
        "",
        F.transform(
            "rows", lambda row: F.concat_ws("\n", row["role"], row["text"], F.lit(""))
        ),
    )
    return parsed_df.select(
        F.col("conv_id").cast("long"),
        "part",
        "n_parts",
        F.size("rows").cast("long").alias("n_turns"),
        serialized.cast("binary").alias("turns"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.col("loss").cast("binary"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = dict.fromkeys(COUNT_COLUMNS, 0)
        for part in parts:
            turns_hash.update(part["turns"])
            loss_hash.update(part["loss"])
            totals = {name: total + part[name] for name, total in totals.items()}
        yield pa.record_batch(
            {
                "conv_id": pa.array([conv_id], pa.int64()),
                "n_turns": [totals["n_turns"]],
                "turns_sha256": [turns_hash.hexdigest()],
                "loss_chars": [totals["loss_chars"]],
                "loss_sha256": [loss_hash.hexdigest()],
                "formatted_chars": [totals["formatted_chars"]],
            }
        )
