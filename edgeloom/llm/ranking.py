"""Top-k document retrieval for a table of query items, using BM25 in integer arithmetic.

A first pass counts the query terms in each text and materializes the counts. Once the corpus statistics are
known, each task builds trees over its own documents (:mod:`fp_tree`) and searches them for all items. Only
the top k documents per item and task are shuffled, so neither frequent terms nor large groups of
duplicates cause task skew.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import require_columns
from edgeloom.llm.batches import WorkerSingleton, slice_by_size, split_text_batches
from edgeloom.llm.documents import Corpus, valid_utf8_text
from edgeloom.llm.expressions import lower_ascii, extract_words
from edgeloom.llm.fp_tree import DocumentTree
from edgeloom.llm.term_vectors import (
    TERM_PATTERN,
    VECTOR_SCHEMA,
    SparseVectors,
    compute_document_frequencies,
    split_terms,
)
from edgeloom.operators.ordering import top_n_per_group, with_row_number
from edgeloom.operators.tables import union_by_name
from edgeloom.runtime.skew import skew_safe_join
from edgeloom.runtime.snapshots import materialize, scoped

# Approximate total terms per query group, whose items share trees. Each item counts as at least MIN_ITEM_TERMS.
TERMS_PER_TEAM = 8192
MIN_ITEM_TERMS = 32
# Size budget per tree, in documents times terms. A tree stores at most twice this many counts.
CELLS_PER_TREE = 1 << 23

HIT_SCHEMA = pa.schema({"item": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()})


class _QueryGroup(NamedTuple):
    """Items searched together: their keys, their ``terms`` by descending document frequency, and the term weights."""

    keys: np.ndarray
    terms: np.ndarray
    weights: SparseVectors


@scoped
def rank_documents(
    documents: DataFrame,
    items: DataFrame,
    count: int = 20,
    block_terms: int = 1_000_000,
) -> DataFrame:
    """Return the top ``count`` documents per ``item_id`` in ``items``, as 1-based ``rank``, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Let N be the number
    of documents with at least one term, L their total term count, df a term's document frequency, and tf its
    frequency in a document of n terms. Each occurrence of the term in the item's ``text`` adds the following
    to the score, using floor division throughout::

        floor(1000 ln((2N + 2) / (2df + 1))) * (10^9 tf / (1000 tf + 12 m)),  where m = 75 + 25 n N / L

    The result is exact. Only positive scores are returned, and ties are broken by ascending ``doc_id``, nulls last.
    Items are broadcast in blocks of at most ``block_terms`` distinct terms plus one item, and each block
    scans the documents once.

    Null or empty text has no terms, and long text is not truncated. Each row of ``documents`` is counted and
    ranked independently. Rows sharing an ``item_id``, including null, form one item from their distinct texts.
    Other columns are dropped. If either input is empty, the result is empty.
    """
    require_columns(items, "items", "item_id", "text")
    if count < 1 or block_terms < 1:
        raise ValueError("count and block_terms must be positive")
    texts_df = Corpus(documents).rows.select(
        F.col("doc_id").cast("long"), valid_utf8_text()
    )
    item_terms_df = _extract_item_terms(items).withColumn(
        "block", F.expr(f"item div {block_terms}")
    )
    snapshot = materialize(item_terms_df, F.collect_set("block").alias("blocks"))
    block_dfs = (
        snapshot.frame.where(F.col("block") == block_id)
        for block_id in sorted(snapshot.metrics["blocks"]) or [0]
    )
    hits_df = union_by_name(
        *(_search_block(texts_df, block_df, count) for block_df in block_dfs)
    )
    hits_with_ids_df = hits_df.join(
        snapshot.frame.select("item", "item_id").distinct(), "item"
    )
    return hits_with_ids_df.selectExpr(
        "item_id", "int(place) AS rank", "doc_id", "score"
    )


def _extract_item_terms(items: DataFrame) -> DataFrame:
    """Return one row per ``item_id`` and ``term``, with the term frequency in ``repeats``.

    The surrogate key ``item`` is the cumulative number of term rows in all preceding items.
    """
    texts_df = items.select(
        F.struct("item_id").alias("key"), valid_utf8_text()
    ).distinct()
    terms_df = texts_df.select(
        "key",
        F.explode(extract_words(lower_ascii(F.col("text")), TERM_PATTERN)).alias(
            "term"
        ),
    )
    numbered_df = with_row_number(
        terms_df.groupBy("key", "term").agg(F.count("*").alias("repeats")),
        ["key", "term"],
    )
    offsets_df = numbered_df.groupBy("key").agg((F.min("place") - 1).alias("item"))
    return skew_safe_join(numbered_df, offsets_df, "key").select(
        "key.item_id", "item", "term", "repeats"
    )


@scoped
def _search_block(texts: DataFrame, block: DataFrame, count: int) -> DataFrame:
    """Return the top documents for a block of items as ``item``, ``doc_id``, ``score`` and ``place`` (the rank)."""
    spark = texts.sparkSession
    item_terms = block.select("item", "term", "repeats").toArrow().sort_by("item")
    encoded_terms = item_terms["term"].combine_chunks().dictionary_encode()
    vectorize = partial(
        _restrict_to_vocabulary,
        vocabulary=spark.sparkContext.broadcast(encoded_terms.dictionary),
    )
    vectors_df = materialize(
        texts.mapInArrow(vectorize, f"doc_id long, n long, {VECTOR_SCHEMA}")
    ).frame

    num_docs, total_terms = vectors_df.selectExpr(
        "count_if(n > 0)", "greatest(sum(n), 1)"
    ).first()
    doc_freqs = compute_document_frequencies(vectors_df, len(encoded_terms.dictionary))
    query_groups = WorkerSingleton(
        spark,
        _build_query_groups,
        item_terms.drop_columns("term"),
        encoded_terms.indices.to_numpy(),
        doc_freqs,
        num_docs,
    )

    length_norm_expr = (
        f"75 + 25 * CAST(n AS decimal(19)) * {num_docs} div {total_terms} AS factor"
    )
    candidates_df = vectors_df.where("size(terms) > 0").selectExpr(
        "doc_id", length_norm_expr, "terms", "counts"
    )
    hits_df = candidates_df.mapInArrow(
        partial(_search_batches, teams=query_groups, count=count),
        "item long, doc_id long, score long",
    )
    return materialize(
        top_n_per_group(
            hits_df, "item", count, [F.desc("score"), F.asc_nulls_last("doc_id")]
        )
    ).frame


def _build_query_groups(
    entries: pa.Table, terms: np.ndarray, frequencies: np.ndarray, documents: int
) -> list[_QueryGroup]:
    idf = np.floor(1000 * np.log((2 * documents + 2) / (2 * frequencies + 1))).astype(
        np.int64
    )
    keys, starts = np.unique(entries["item"].to_numpy(), return_index=True)
    item_vectors = SparseVectors(
        np.append(starts, len(terms)), terms, idf[terms] * entries["repeats"].to_numpy()
    )
    query_groups = []
    for item_slice in slice_by_size(
        np.maximum(np.diff(item_vectors.bounds), MIN_ITEM_TERMS), TERMS_PER_TEAM
    ):
        weights = item_vectors.take(item_slice)
        group_terms = np.unique(weights.terms)
        group_terms = group_terms[np.argsort(-frequencies[group_terms], kind="stable")]
        query_groups.append(
            _QueryGroup(keys[item_slice], group_terms, weights.restricted(group_terms))
        )
    return query_groups


def _restrict_to_vocabulary(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        terms, row_indices = split_terms(batch["text"])
        term_ids = (
            pc.index_in(terms, value_set=vocabulary.value).fill_null(-1).to_numpy()
        )
        doc_lengths = np.bincount(row_indices, minlength=len(batch))
        vectors = SparseVectors.counted(len(batch), row_indices, term_ids)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n": doc_lengths, **vectors.columns()}
        )


def _search_batches(
    batches: Iterator[pa.RecordBatch], teams: WorkerSingleton, count: int
) -> Iterator[pa.RecordBatch]:
    collectors = [_TopKCollector(query_group, count) for query_group in teams.get()]
    for batch in batches:
        # Sort by doc_id because a tree breaks ties by row order.
        sorted_batch = batch.sort_by("doc_id")
        for collector in collectors:
            collector.search(sorted_batch)
    for collector in collectors:
        yield from collector.hits.to_batches()


class _TopKCollector:
    """Collects a query group's top-k hits in one task. Each item's k-th best score prunes later trees from the root."""

    def __init__(self, team: _QueryGroup, count: int):
        self._team, self._count = team, count
        self._floors = np.ones(len(team.keys), np.int64)
        self.hits = HIT_SCHEMA.empty_table()

    def search(self, batch: pa.RecordBatch) -> None:
        keys, terms, weights = self._team
        for row_slice in slice_by_size(np.full(len(batch), len(terms)), CELLS_PER_TREE):
            chunk = batch[row_slice]
            tree = DocumentTree(
                SparseVectors.read(chunk).restricted(terms),
                chunk["factor"].to_numpy(),
                len(terms),
            )
            item_indices, doc_indices, scores = tree.search(
                weights, self._floors, self._count
            )
            self._add(
                pa.table(
                    [keys[item_indices], chunk["doc_id"].take(doc_indices), scores],
                    schema=HIT_SCHEMA,
                )
            )

    def _add(self, found: pa.Table) -> None:
        sort_keys = [
            ("item", "ascending"),
            ("score", "descending"),
            ("doc_id", "ascending"),
        ]
        hits = pa.concat_tables([self.hits, found]).sort_by(sort_keys)
        item_indices = np.searchsorted(self._team.keys, hits["item"].to_numpy())
        ranks = (
            np.arange(len(item_indices))
            - np.searchsorted(item_indices, item_indices)
            + 1
        )
        self._floors[item_indices[ranks == self._count]] = hits["score"].to_numpy()[
            ranks == self._count
        ]
        self.hits = hits.filter(ranks <= self._count)
