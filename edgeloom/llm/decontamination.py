"""Detect benchmark questions in documents, including variants with different numbers, names or units.

Both sides are converted to templates (see :mod:`readings`), and their token windows are hash-joined. A match
counts only if its slots are filled consistently: slots with equal values in the question must be equal in the
document, and slots with different values must differ there too. A size-bounded Bloom filter drops nearly all
corpus windows before the shuffle, so the benchmark itself is never broadcast.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import require_columns
from edgeloom.llm.batches import (
    WorkerSingleton,
    WordCache,
    to_binary_array,
    offsets_to_segment_ids,
    split_text_batches,
)
from edgeloom.llm.documents import DOCUMENT_KEY_SCHEMA, Corpus, valid_utf8_text
from edgeloom.llm.readings import TokenView, build_token_views
from edgeloom.llm.slots import hashed_tokens
from edgeloom.operators.tables import union_by_name
from edgeloom.runtime.skew import skew_safe_join, balanced_join
from edgeloom.runtime.snapshots import materialize, scoped

WINDOW_SCHEMA = (
    "start int, key long, is_template boolean, evidence double, slots binary"
)

# In priority order: a position with several matching windows is counted under the first type that applies.
MATCH_COUNT_COLUMNS = ("n_verbatim", "n_refilled", "n_inconsistent", "n_weak")

# The Bloom filter uses four 64-bit cells per window, capped at 16 MB. Overfilling it only adds false positives.
MAX_FILTER_CELLS = 1 << 21
BLOOM_FILTER_SHIFTS = (46, 52, 58)


@scoped
def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_evidence: float = 5,
) -> DataFrame:
    """Annotate each document with its matches against ``benchmark`` (``item_id``, ``text``).

    ``n_verbatim`` counts positions where a window matches an item exactly, ignoring case and punctuation.
    ``n_refilled`` counts template matches with different but consistent slot values, and ``n_inconsistent``
    counts template matches that fail the slot check. Either of the first two marks a document as
    ``contaminated``, and ``item_ids`` lists the items matched that way. A slot value may span any number of words
    on either side, as when Anna becomes Mary Jane or 12 becomes twenty-five. Arithmetic signs must match.

    A window has ``window`` tokens; any shorter item forms a single window. Its evidence score is 1 per token
    that must match plus 1/3 per slot. Matches below ``min_evidence``, such as "yes or no", are counted in
    ``n_weak`` and their items listed in ``weak_item_ids``, but do not mark the document as contaminated. A window
    containing only slots, such as a row of numbers, has no template and can only match verbatim.

    Null and empty texts are never contaminated, and an empty benchmark matches nothing. Each row is evaluated
    on its text regardless of its id. Other columns pass through unless a result column replaces them, and
    empty input produces empty output.
    """
    corpus = Corpus(documents)
    result_columns = {
        "contaminated": F.expr("nvl(n_verbatim + n_refilled > 0, false)"),
        **{name: F.coalesce(name, F.lit(0)) for name in MATCH_COUNT_COLUMNS},
        **{name: F.coalesce(name, F.array()) for name in ("item_ids", "weak_item_ids")},
    }
    summary_df = _find_contamination(corpus, benchmark, window, min_evidence)
    return corpus.restore(
        corpus.with_facts(summary_df).withColumns(result_columns), *result_columns
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving the input columns."""
    corpus = Corpus(documents)
    return corpus.restore(
        find_contamination(corpus.rows, benchmark, **options).where(
            ~F.col("contaminated")
        )
    )


def _find_contamination(
    corpus: Corpus, benchmark: DataFrame, window: int, min_evidence: float
) -> DataFrame:
    """Return one summary row for each ``_doc`` that shares a window with the benchmark."""
    require_columns(benchmark, "benchmark items", "item_id", "text")
    if not 1 <= window <= 255:
        raise ValueError("A window has between 1 and 255 tokens")
    spark = benchmark.sparkSession
    memo = WorkerSingleton(spark, partial(WordCache, hashed_tokens))

    extract_windows = partial(
        _extract_benchmark_windows, sizes=range(1, window + 1), memo=memo
    )
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    windows_df = benchmark.select("item_id", valid_utf8_text()).mapInArrow(
        extract_windows, f"item_id {id_type}, {WINDOW_SCHEMA}"
    )
    item_windows = materialize(
        windows_df, F.collect_set(F.length("slots")).alias("sizes")
    )
    slot_patterns_df = item_windows.frame.groupBy("key").agg(
        F.collect_set("slots").alias("fillings")
    )

    cells = spark.sparkContext.broadcast(
        _build_bloom_filter(item_windows.frame, item_windows.rows)
    )
    probe = partial(
        _extract_candidate_windows,
        sizes=list(item_windows.metrics["sizes"]),
        cells=cells,
        memo=memo,
    )
    candidates_df = corpus.rows.select("_doc", valid_utf8_text()).mapInArrow(
        probe, f"{DOCUMENT_KEY_SCHEMA}, {WINDOW_SCHEMA}"
    )
    flag_exprs = (
        f"evidence >= {min_evidence} AS is_strong",
        "array_contains(fillings, slots) AS is_found",
    )
    matches = skew_safe_join(candidates_df, slot_patterns_df, "key").selectExpr(
        "_doc", "start", "key", "slots", "is_template", *flag_exprs
    )
    matches = materialize(matches.where("is_strong OR is_found"))

    match_type = F.expr(
        "CASE WHEN NOT is_strong THEN 3 WHEN NOT is_found THEN 2 ELSE int(is_template) END"
    )
    positions_df = matches.frame.groupBy("_doc", "start").agg(
        F.min(match_type).alias("kind")
    )
    consistent_df = (
        matches.frame.where("is_found")
        .select("_doc", "key", "slots", "is_strong")
        .distinct()
    )
    matched_items_df = balanced_join(
        consistent_df,
        item_windows.frame.select("key", "slots", "item_id").distinct(),
        ["key", "slots"],
    )
    strong_ids, weak_ids = (
        F.expr(f"collect_set(IF(is_strong = {flag}, item_id, NULL))")
        for flag in (True, False)
    )
    summary_df = (
        union_by_name(positions_df, matched_items_df)
        .groupBy("_doc")
        .agg(
            *(
                F.count_if(F.col("kind") == index).alias(name)
                for index, name in enumerate(MATCH_COUNT_COLUMNS)
            ),
            F.sort_array(strong_ids).alias("item_ids"),
            F.sort_array(F.array_except(weak_ids, strong_ids)).alias("weak_item_ids"),
        )
    )
    return materialize(summary_df).frame


def _extract_benchmark_windows(
    batches: Iterator[pa.RecordBatch], sizes: Sequence[int], memo: WorkerSingleton
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        for view in build_token_views(batch["text"], memo.get()):
            window_sizes = np.minimum(np.diff(view.bounds), sizes[-1])[
                offsets_to_segment_ids(view.bounds)
            ]
            for size in sizes:
                keys = view.keys(size)
                starts = np.flatnonzero(window_sizes[: len(keys)] == size)
                yield _build_window_batch(batch, view, starts, keys, size)


def _extract_candidate_windows(
    batches: Iterator[pa.RecordBatch],
    sizes: Sequence[int],
    cells: Broadcast,
    memo: WorkerSingleton,
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        for view, size in product(build_token_views(batch["text"], memo.get()), sizes):
            keys = view.keys(size)
            cell_bits = cells.value[keys.view(np.int64) & (len(cells.value) - 1)]
            is_candidate = (
                reduce(
                    np.bitwise_and,
                    (
                        cell_bits >> (keys >> shift & 63)
                        for shift in BLOOM_FILTER_SHIFTS
                    ),
                )
                & 1
            )
            yield _build_window_batch(
                batch, view, np.flatnonzero(is_candidate), keys, size
            )


def _build_window_batch(
    batch: pa.RecordBatch,
    view: TokenView,
    starts: np.ndarray,
    keys: np.ndarray,
    size: int,
) -> pa.RecordBatch:
    """Build rows for the windows at ``starts`` that fit within one text and contain a literal token.

    The first column of ``batch`` must identify the texts.
    """
    rows = np.searchsorted(view.bounds, starts, side="right") - 1
    evidence = view.evidence(starts, size)
    is_valid = (
        (evidence > 0)
        & (starts + size <= view.bounds[rows + 1])
        & view.is_new(starts, size)
    )
    rows, starts = rows[is_valid], starts[is_valid]
    return pa.record_batch(
        {
            batch.schema.names[0]: batch[0].take(rows),
            "start": (view.place(starts) - view.place(view.bounds[rows])).astype(
                np.int32
            ),
            "key": keys[starts].view(np.int64),
            "is_template": np.full(len(rows), view.is_template),
            "evidence": evidence[is_valid],
            "slots": to_binary_array(
                view.slots(starts, size).ravel(), np.arange(len(rows) + 1) * size
            ),
        }
    )


def _build_bloom_filter(windows_df: DataFrame, count: int) -> np.ndarray:
    """Build a Bloom filter where each key sets three bits of one cell. Only cells, not keys, reach the driver."""
    cells = np.zeros(min(MAX_FILTER_CELLS, 1 << (4 * count).bit_length()), np.int64)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(key, {shift}) & 63))"
        for shift in BLOOM_FILTER_SHIFTS
    )
    cell_masks = (
        windows_df.groupBy(F.col("key").bitwiseAND(len(cells) - 1))
        .agg(F.bit_or(F.expr(mask_expr)))
        .toArrow()
    )
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return cells.view(np.uint64)
