"""Queries that run each operator on a data directory with production settings. Each takes ``(spark, data_dir)``."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm import text_measures as measures
from edgeloom.llm.alignment import score_alignments
from edgeloom.llm.chat import format_conversations
from edgeloom.llm.chat_audit import audit_conversations
from edgeloom.llm.decontamination import find_contamination
from edgeloom.llm.documents import text_or_empty
from edgeloom.llm.expressions import extract_words
from edgeloom.llm.licenses import scan_licenses
from edgeloom.llm.lines import remove_repeated_lines
from edgeloom.llm.packing import pack_documents
from edgeloom.llm.quality import BASE_RULES, judge_quality
from edgeloom.llm.ranking import rank_documents
from edgeloom.llm.records import read_records, write_records
from edgeloom.llm.simhash import near_duplicate_groups
from edgeloom.llm.substrings import remove_repeated_passages
from edgeloom.llm.token_counts import count_tokens
from edgeloom.llm.toxicity import score_toxicity
from edgeloom.runtime.storage import scratch_path
from edgeloom.sources.dataset import table_path


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``benchmark``, ``labels`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, table))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, returning word counts and a hash of the remaining words."""
    kept_sha256 = F.sha2(F.concat_ws(" ", extract_words(text_or_empty())), 256).alias(
        "kept_sha256"
    )
    return remove_repeated_passages(read_table(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", kept_sha256
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    report = (
        measures.n_words,
        measures.word_chars,
        measures.n_symbols,
        measures.n_dup_lines,
        measures.n_repeat_words,
    )
    measure_cols = {measure: F.col(measure.__name__) for measure in report}
    document = measures.Document(
        text_or_empty(), extract_words(text_or_empty()), measure_cols
    )
    base_failed = reduce(or_, (rule.rejects(document) for rule in BASE_RULES)).alias(
        "base_failed"
    )
    evaluated_df = judge_quality(read_table(spark, data_dir), report=report)
    return evaluated_df.select("doc_id", *measure_cols.values(), base_failed, "kept")


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary records of token ids, then read them back and summarize each record."""
    output_dir = scratch_path(spark, "records")
    write_records(read_table(spark, data_dir), output_dir)
    return read_records(spark, output_dir).select(
        "doc_id", "start", "n_tokens", ids_crc32()
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, either verbatim or with different numbers, names or units."""
    contamination_df = find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "contaminated",
        "n_verbatim",
        "n_refilled",
        "n_inconsistent",
        "n_weak",
        "item_ids",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, returning each document's text and duplicate counts."""
    return remove_repeated_lines(read_table(spark, data_dir)).select(
        "doc_id", "n_lines", "n_exact", "n_near", "text"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    return near_duplicate_groups(read_table(spark, data_dir))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes."""
    return scan_licenses(read_table(spark, data_dir).select("doc_id", "text")).drop(
        "text", "matches"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1024 tokens and return the position of each piece."""
    packed_df = pack_documents(read_table(spark, data_dir))
    return packed_df.select(
        "doc_id", "piece", "start", "length", ids_crc32(), "sequence_id", "offset"
    )


def chat_round_trip(
    spark: SparkSession, data_dir: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Format all conversations, including any ``extra_turns``, then parse the output back and return its digests."""
    turns_df = read_table(spark, data_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    return audit_conversations(
        format_conversations(
            turns_df if extra_turns is None else turns_df.unionByName(extra_turns)
        )
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each sentence of each document. A token spanning two sentences is assigned by its midpoint."""
    return count_tokens(read_table(spark, data_dir), "sentences", rule="midpoint")


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score how common its alignment links are."""
    groups_sha256 = (
        F.when(F.col("groups") != "", F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    scored_df = score_alignments(read_table(spark, data_dir), keep=[groups_sha256])
    count_cols = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    return scored_df.select("doc_id", *count_cols, "groups_sha256", "n_unique")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and evidence. Labels for 20% of ids are held out from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored_df = score_toxicity(
        read_table(spark, data_dir),
        read_table(spark, data_dir, "labels").where(~is_held_out),
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "evidence", "terms"
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    return rank_documents(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def ids_crc32() -> Column:
    """Return the unsigned CRC-32 checksum of the binary column ``ids``."""
    return F.crc32("ids").alias("ids_crc32")
