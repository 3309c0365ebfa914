"""Exact substring deduplication across documents, using one FM-index per shard.

Querying every shard with every document would be quadratic, so the data is sharded by content.
The *anchor* of a window is its minimizer: the minimum hash over its word n-grams. Consecutive windows
with the same anchor form a *passage*. Identical windows have identical anchors, so a passage only needs
to be searched in its anchor's shard. Only offsets and hashes are shuffled until an anchor is known to recur.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.batches import (
    flatten_bytes,
    offsets_to_segment_ids,
    split_words,
    split_text_batches,
    compute_rolling_hashes,
)
from edgeloom.llm.documents import (
    DOCUMENT_KEY_SCHEMA,
    Corpus,
    valid_utf8_text,
    text_or_empty,
)
from edgeloom.llm.expressions import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    index_range,
    let,
    record,
    split_runs,
    extract_words,
)
from edgeloom.llm.fm_index import FMIndex
from edgeloom.operators.tables import union_by_name
from edgeloom.runtime.skew import skew_safe_join
from edgeloom.runtime.snapshots import materialize, scoped


@scoped
def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    shard_words: int = 1_000_000,
    crowded: int = 5_000,
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller id.

    Windows are matched against the original input, and repeats within a document are kept. The result
    has the deduplicated ``text``, in which each word keeps its trailing whitespace; ``n_words`` before
    removal; ``n_removed``; and ``removed``, the removed spans as zero-based, end-exclusive word offsets.

    Each shard indexes about ``shard_words`` words. A hot anchor, one with more than ``crowded`` distinct
    passages, is split using longer anchors. Both settings bound task memory and never affect the result.

    Null and short texts are unchanged. Rows with the same id are not deduplicated against each other, and
    null ids sort last. Other columns pass through unless an output column overwrites them. Empty input
    yields empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    corpus = Corpus(documents)
    spans = _find_repeated_spans(corpus, window, shard_words, crowded)
    merged_spans = spans.groupBy("_doc").agg(
        _merge(F.collect_set(F.struct("start", "end"))).alias("removed")
    )
    docs_with_spans = corpus.with_facts(merged_spans)
    removed = F.coalesce("removed", F.array())
    output_columns = {
        "text": F.when(
            F.size(removed) > 0, _remove_spans(F.col("text"), removed)
        ).otherwise(F.col("text")),
        "n_words": F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long"),
        "n_removed": F.aggregate(
            removed, F.lit(0), lambda acc, span: acc + (span["end"] - span["start"])
        ).cast("long"),
        "removed": removed,
    }
    return corpus.restore(
        docs_with_spans.withColumns(output_columns), "n_words", "n_removed", "removed"
    )


def _find_repeated_spans(
    corpus: Corpus, window: int, shard_words: int, crowded: int
) -> DataFrame:
    """Return the spans (``_doc``, ``start``, ``end``) that together cover exactly the repeated windows.

    Passages with a hot anchor are reprocessed with the anchor length doubled. An anchor as long as the
    window is never treated as hot, since it has very few distinct passages.
    """
    texts = corpus.rows.select("_doc", F.lit(0).alias("start"), valid_utf8_text())
    anchor_words = window // 5 or 1
    span_dfs = []
    while True:
        passages = _find_recurring_passages(texts, window, anchor_words)
        originals = passages.where(~F.col("is_copy"))
        is_hot_anchor = ((F.count("*") > crowded) & F.lit(anchor_words < window)).alias(
            "is_crowded"
        )
        shared_anchors = (
            originals.groupBy("anchor")
            .agg(_in_multiple_documents(), is_hot_anchor)
            .where("is_shared")
        )
        candidates = materialize(
            skew_safe_join(originals, shared_anchors, "anchor").select(
                "_doc", "start", "end", "anchor", "is_crowded"
            ),
            F.expr("sum(IF(is_crowded, 0, end - start)) AS words"),
            F.expr("count_if(is_crowded) AS crowded"),
            free_shuffles=True,
        )
        span_dfs.append(passages.where("is_copy"))
        candidate_texts = _with_passage_text(candidates.frame, corpus)
        if candidates.metrics["crowded"]:
            candidate_texts = materialize(candidate_texts, free_shuffles=True).frame
        if candidates.metrics["words"]:
            num_shards = math.ceil(candidates.metrics["words"] / shard_words)
            span_dfs.append(
                _search_shards(
                    candidate_texts.where(~F.col("is_crowded")), num_shards, window
                )
            )
        if not candidates.metrics["crowded"]:
            return union_by_name(
                *(spans.select("_doc", "start", "end") for spans in span_dfs)
            )
        texts = candidate_texts.where("is_crowded").select("_doc", "start", "text")
        anchor_words = min(window, 2 * anchor_words)


def _search_shards(passages: DataFrame, num_shards: int, window: int) -> DataFrame:
    """Partition the passages into shards by anchor and search each shard in a separate task."""
    shard_id = F.pmod("anchor", F.lit(num_shards)).cast("int").alias("shard")
    by_shard = (
        passages.select(shard_id, "_doc", "start", "text")
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
    )
    return by_shard.applyInArrow(
        lambda shard: _search_shard(shard, window),
        passages.select("_doc", "start", "end").schema,
    )


def _find_recurring_passages(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return passages whose anchor occurs in multiple documents, flagging exact duplicates so they can skip indexing."""
    schema = f"{DOCUMENT_KEY_SCHEMA}, start int, end int, anchor long, digest long"
    passages = texts.mapInArrow(
        partial(_split_into_passages, window=window, anchor_words=anchor_words), schema
    )
    passages = materialize(passages, free_shuffles=True)
    shared_anchors = (
        passages.frame.groupBy("anchor")
        .agg(_in_multiple_documents())
        .where("is_shared")
    )
    recurring = materialize(
        skew_safe_join(passages.frame, shared_anchors, "anchor", "left_semi"),
        free_shuffles=True,
    )
    passages.discard()
    flagged = _flag_duplicate_passages(
        recurring.frame.withColumn("content", F.struct("anchor", "digest"))
    )
    return materialize(
        flagged.select("_doc", "start", "end", "anchor", "is_copy"), free_shuffles=True
    ).frame


def _in_multiple_documents() -> Column:
    return (F.min("_doc.id") < F.max("_doc.id")).alias("is_shared")


def _flag_duplicate_passages(passages: DataFrame) -> DataFrame:
    """Add ``is_copy``, true if an earlier document has a passage with the same 128-bit ``content`` hash."""
    first_ids = passages.groupBy("content").agg(F.min("_doc.id").alias("first_id"))
    return skew_safe_join(passages, first_ids, "content").withColumn(
        "is_copy", F.col("_doc.id") > F.col("first_id")
    )


def _with_passage_text(passages: DataFrame, corpus: Corpus) -> DataFrame:
    """Add each passage's ``text``, splitting each document into words only once."""

    def add_text(words: Column, passage: Column) -> Column:
        passage_words = F.slice(
            words, passage["start"] + 1, passage["end"] - passage["start"]
        )
        return passage.withField("text", F.concat_ws(" ", passage_words))

    passages_by_doc = passages.groupBy("_doc").agg(
        F.collect_set(F.struct(*passages.drop("_doc").columns)).alias("passages")
    )
    with_text = let(
        extract_words(F.col("text")),
        lambda words: F.transform("passages", lambda passage: add_text(words, passage)),
    )
    return corpus.with_facts(passages_by_doc, "inner").select(
        "_doc", F.inline(with_text)
    )


def _split_into_passages(
    batches: Iterator[pa.RecordBatch], window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into passages that cover every window. ``start`` is each text's word offset in its document."""
    for batch in split_text_batches(batches):
        words, offsets = split_words(batch["text"])
        word_rows = offsets_to_segment_ids(offsets)
        window_starts = np.flatnonzero(
            np.arange(len(words)) + window <= offsets[word_rows + 1]
        )
        if not len(window_starts):
            continue
        anchors = _sliding_minimum(
            compute_rolling_hashes(_hash_words(words), anchor_words),
            window - anchor_words + 1,
        )[window_starts]
        is_run_start = np.concatenate(
            [
                [True],
                (anchors[1:] != anchors[:-1])
                | (np.diff(word_rows[window_starts]) != 0),
            ]
        )
        # The anchor never changes in highly repetitive text, so long runs are split as well.
        position_in_run = (
            np.arange(len(window_starts))
            - np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]
        )
        first_windows = np.flatnonzero(position_in_run % window == 0)
        starts = window_starts[first_windows]
        ends = (
            window_starts[np.append(first_windows[1:], len(window_starts)) - 1] + window
        )
        rows = word_rows[starts]
        doc_offsets = offsets[rows] - batch["start"].to_numpy()[rows]
        yield pa.record_batch(
            {
                "_doc": batch["_doc"].take(rows),
                "start": (starts - doc_offsets).astype(np.int32),
                "end": (ends - doc_offsets).astype(np.int32),
                "anchor": anchors[first_windows].view(np.int64),
                "digest": _hash_passages(words, starts, ends).view(np.int64),
            }
        )


def _hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.binary()).dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
        encoded.indices.to_numpy()
    ]


def _hash_passages(words: pa.Array, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(words.cast(pa.binary()), b"", b" ")
    )
    view = memoryview(data)
    passages = (
        view[start:end]
        for start, end in zip(offsets[starts].tolist(), offsets[ends].tolist())
    )
    return np.fromiter(map(xxhash.xxh3_64_intdigest, passages), np.uint64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Build an FM-index over a shard's passages and query it with each one for matches in earlier documents."""
    words, offsets = split_words(shard["text"].combine_chunks())
    encoded = words.dictionary_encode()
    doc_keys = shard["_doc"].combine_chunks()
    passages = encoded.indices.to_numpy(), offsets, doc_keys.field("id").to_numpy()
    rows, starts, ends = (
        FMIndex(*passages, alphabet=len(encoded.dictionary))
        .long_matches(*passages, window)
        .T
    )
    passage_starts = shard["start"].to_numpy()[rows]
    spans = {
        "start": (passage_starts + starts).astype(np.int32),
        "end": (passage_starts + ends).astype(np.int32),
    }
    return pa.table({"_doc": doc_keys.take(rows), **spans})


def _merge(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. No two spans share a window, so sorting by start also sorts by end."""
    runs = split_runs(
        F.sort_array(spans), lambda previous, span: span["start"] > previous["end"]
    )
    return F.transform(
        runs,
        lambda run: record(start=run[0]["start"], end=F.element_at(run, -1)["end"]),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def get_remaining_words(words: Column) -> Column:
        def slice_gap(index: Column) -> Column:
            start = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
            return F.slice(
                words,
                start + 1,
                F.coalesce(F.get(spans, index)["start"], F.size(words)) - start,
            )

        return F.flatten(F.transform(index_range(F.size(spans) + 1), slice_gap))

    return F.concat_ws(
        "",
        F.regexp_extract(text, f"^{WHITESPACE_PATTERN}*", 0),
        let(
            extract_words(text, f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"),
            get_remaining_words,
        ),
    )
