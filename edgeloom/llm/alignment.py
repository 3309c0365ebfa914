"""Align two tokenizers over a corpus to build a mapping between their vocabularies and measure its consistency.

Each text is encoded once. The same task aligns its tokens (:mod:`token_links`) and builds an inverted bitmap index
of the links (:mod:`pair_index`). Downstream steps read the bitmaps, so texts and individual links are never shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgeloom.llm.batches import WorkerSingleton, split_text_batches
from edgeloom.llm.documents import Corpus
from edgeloom.llm.pair_index import (
    DOCUMENTS_PER_BLOCK,
    PAIR_KEY_COLUMNS,
    POSTING_SCHEMA,
    PairIndex,
    build_postings,
)
from edgeloom.llm.token_links import TokenizerPair
from edgeloom.runtime.snapshots import materialize, scoped

ALIGNMENT_SCHEMA = "block long, slot long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"


@scoped
def score_alignments(
    documents: DataFrame,
    tokenizers: TokenizerPair = TokenizerPair(),
    keep: Sequence[Column | str] = ("groups",),
) -> DataFrame:
    """Align the two tokenizations of each row and score its links by their corpus frequency.

    The output has ``doc_id``; the token counts ``n_a`` and ``n_b``; ``n_groups`` and ``n_links``; ``groups``, the
    token ids of each group serialized as ``a1,a2|b1;a3|b2,b3``; and three aggregates over the links. A pair's
    frequency is the number of links between its two ids across the corpus. ``n_best`` counts links whose pair is
    the most frequent for its B id, including ties; ``count_sum`` sums the links' pair frequencies; and
    ``n_unique`` counts links whose pair occurs in no other document.

    ``groups`` is several times larger than the text. To reduce storage, pass expressions over it in ``keep`` instead.

    Text that is null, empty or invalid UTF-8, or that does not round-trip through both tokenizers, yields zero
    counts and empty groups. Text is never truncated. Each row is a separate document regardless of its id,
    other columns are dropped, and empty input produces an empty result.
    """
    index = index_links(documents, tokenizers, keep)
    weight_exprs = (
        "is_best AS n_best",
        "n_links AS count_sum",
        "n_documents = 1 AS n_unique",
    )
    return index.scores(
        _with_best_match(index.pair_counts()).selectExpr(
            *PAIR_KEY_COLUMNS, *weight_exprs
        )
    )


@scoped
def vocabulary_map(
    documents: DataFrame, tokenizers: TokenizerPair = TokenizerPair()
) -> DataFrame:
    """Return ``n_documents``, ``n_links`` and ``is_best`` (most frequent for the B id) per linked ``a_id`` and ``b_id``.

    Input rows are handled as in :func:`score_alignments`.
    """
    return _with_best_match(index_links(documents, tokenizers, keep=()).pair_counts())


@scoped
def store_pair_index(
    documents: DataFrame, location: str, tokenizers: TokenizerPair = TokenizerPair()
) -> PairIndex:
    """Save the bitmap index of a corpus, so later jobs can count pairs and look up their documents without re-encoding.

    Input rows are handled as in :func:`score_alignments`, and groups are not stored. Read it with ``PairIndex.load``.
    """
    return index_links(documents, tokenizers, keep=()).save(location)


@scoped
def score_against(
    documents: DataFrame, corpus: PairIndex, tokenizers: TokenizerPair = TokenizerPair()
) -> DataFrame:
    """Score the links of new ``documents`` against a stored ``corpus`` index, which must use the same tokenizers.

    The output matches :func:`score_alignments` without ``groups``, but all pair frequencies come from the corpus.
    ``n_unseen`` replaces ``n_unique`` and counts links whose pair is absent from the corpus and any mapping built on it.
    """
    weight_exprs = "is_best AS n_best", "n_links AS count_sum", "1 AS n_seen"
    pair_weights_df = _with_best_match(corpus.pair_counts()).selectExpr(
        *PAIR_KEY_COLUMNS, *weight_exprs
    )
    scored_df = index_links(documents, tokenizers, keep=()).scores(pair_weights_df)
    return scored_df.withColumn("n_unseen", F.col("n_links") - F.col("n_seen")).drop(
        "n_seen"
    )


def index_links(
    documents: DataFrame, tokenizers: TokenizerPair, keep: Sequence[Column | str]
) -> PairIndex:
    """Align all documents and materialize the inverted index of their links.

    A block's documents and postings are written by the same task attempt, so they stay consistent across retries.
    """
    valid_text = F.coalesce(F.try_validate_utf8("text"), F.lit("")).alias("text")
    schema = StructType.fromDDL(f"{ALIGNMENT_SCHEMA}, {POSTING_SCHEMA}")
    align_fn = partial(
        _align_batches,
        aligner=tokenizers.on_workers(documents.sparkSession),
        schema=to_arrow_schema(schema),
    )
    aligned_df = (
        Corpus(documents)
        .rows.select(F.col("doc_id").cast("long"), valid_text)
        .mapInArrow(align_fn, schema)
    )
    index_df = materialize(
        aligned_df.select(*aligned_df.drop("groups").columns, *keep)
    ).frame
    posting_cols = StructType.fromDDL(POSTING_SCHEMA).names
    is_document = F.col("slot").isNotNull()
    return PairIndex(
        index_df.where(is_document).drop(*posting_cols),
        index_df.where(~is_document).select("block", *posting_cols),
    )


def _with_best_match(pair_counts_df: DataFrame) -> DataFrame:
    """Add ``is_best``, which flags the most frequent pairs for each ``b_id``.

    Each window partition has at most one row per A id, regardless of corpus size.
    """
    return pair_counts_df.withColumn(
        "is_best", F.col("n_links") == F.max("n_links").over(Window.partitionBy("b_id"))
    )


def _align_batches(
    batches: Iterator[pa.RecordBatch], aligner: WorkerSingleton, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield each block's document rows and then its posting rows, both padded with nulls to the shared schema."""
    blocks = (
        batch.slice(offset, DOCUMENTS_PER_BLOCK)
        for batch in split_text_batches(batches)
        for offset in range(0, len(batch), DOCUMENTS_PER_BLOCK)
    )
    for block_id, block in enumerate(blocks, TaskContext.get().partitionId() << 32):
        alignment_columns, a_ids, b_ids = aligner.get().align(block["text"])
        documents = pa.record_batch(
            {
                "slot": np.arange(len(block)),
                "doc_id": block["doc_id"],
                **alignment_columns,
            }
        )
        for records in (
            documents,
            pa.record_batch(build_postings(a_ids, b_ids, alignment_columns["n_links"])),
        ):
            columns_by_name = dict(
                zip(records.schema.names, records.columns),
                block=np.full(len(records), block_id),
            )
            yield pa.record_batch(
                [
                    columns_by_name.get(field.name, pa.nulls(len(records), field.type))
                    for field in schema
                ],
                schema,
            )
