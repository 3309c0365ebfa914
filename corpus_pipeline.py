"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the
full output of the previous stage. All but the last preserve the input schema, regardless of column
names. Every stage processes texts without truncation and returns an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.decontamination import drop_contaminated
from edgeloom.llm.lines import drop_repeated_lines
from edgeloom.llm.packing import pack_documents
from edgeloom.llm.progress import StageCheckpointStore
from edgeloom.llm.quality import MIN_WORDS, drop_low_quality
from edgeloom.llm.queries import ids_crc32, read_table
from edgeloom.llm.simhash import drop_near_duplicates
from edgeloom.runtime.snapshots import materialize, scoped
from edgeloom.session import build_session
from edgeloom.sources.dataset import table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule.

    Null and empty texts are dropped, and long texts are evaluated in full. Duplicate rows are kept or dropped
    together, extra columns pass through regardless of name, and empty input yields empty output.
    """
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, drop documents that become too short, and recompute ``n_chars``.

    Null and empty texts are unchanged, long lines are compared in full, and null ids sort last. Duplicate rows
    are not deduplicated against each other, extra columns pass through regardless of name, and empty input
    yields empty output.
    """
    deduped_df = drop_repeated_lines(docs, min_words=MIN_WORDS)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate group.

    Null and empty texts form one group, long texts are hashed in full, and null ids sort last. Duplicate rows
    collapse to one, extra columns pass through regardless of name, and empty input yields empty output.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``.

    Null and empty texts are kept, and long texts are searched in full. Duplicate rows are kept or dropped
    together, extra columns pass through regardless of name, and empty input yields empty output.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its chunks, with token ids and checksums, into sequences of at most 1024 tokens.

    A null or empty text encodes to just the end-of-text token, and a long text spans several sequences. Duplicate
    rows and null ids are packed normally, extra columns are dropped, and empty input yields empty output.
    """
    packed_df = pack_documents(docs)
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        ids_crc32(),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to Parquet for the next."""
    return _run_first_stages(spark, sf_dir, len(STAGES))


def run_stages(
    spark: SparkSession, sf_dir: str, progress: StageCheckpointStore
) -> dict[str, DataFrame]:
    """Return each stage's output by name, computing only the stages not yet checkpointed in ``progress``."""
    docs, results = read_table(spark, sf_dir), {}
    for name, stage in STAGES:
        docs = results[name] = progress.result(
            name, partial(stage, spark, docs, sf_dir)
        )
    return results


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline, resuming from any checkpoints for these inputs, and print each stage's row count."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "work_dir", help="folder on shared storage that keeps the stages' results"
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default, that of spark-submit or this machine",
    )
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    input_paths = [
        table_path(options.data_dir, table) for table in ("documents", "benchmark")
    ]
    checkpoint_store = StageCheckpointStore(spark, options.work_dir, input_paths)
    for name, result in run_stages(spark, options.data_dir, checkpoint_store).items():
        print(f"{name}: {result.count()} rows below {checkpoint_store.folder}/{name}")


@scoped
def _run_first_stages(spark: SparkSession, sf_dir: str, count: int) -> DataFrame:
    """Run the first ``count`` stages and materialize the result, then delete the earlier stages' files."""
    if not count:
        return read_table(spark, sf_dir)
    _, stage = STAGES[count - 1]
    return materialize(
        stage(spark, _run_first_stages(spark, sf_dir, count - 1), sf_dir),
        free_shuffles=True,
    ).frame


if __name__ == "__main__":
    main()
