"""Near-duplicate detection with SimHash: link fingerprints by Hamming distance, then find connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.batches import lengths_to_offsets
from edgeloom.llm.documents import Corpus, text_or_empty
from edgeloom.llm.expressions import index_range, let, lower_ascii, extract_words
from edgeloom.llm.hamming import FINGERPRINT_BITS, hamming_join
from edgeloom.operators.components import component_members
from edgeloom.operators.ordering import top_n_per_group
from edgeloom.operators.tables import union_by_name
from edgeloom.runtime.skew import skew_safe_join
from edgeloom.runtime.snapshots import materialize, scoped


def compute_fingerprints(df: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Replace ``text`` with a 64-bit SimHash ``fingerprint``, the bitwise majority of its shingle hashes.

    A-Z are lowercased, and each shingle's words are joined with a space and hashed with XXH64, seed 42.
    Every occurrence of a shingle counts, and tied bits are 0. Text shorter than one shingle is treated as
    a single shingle, and text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return F.xxhash64(
                F.concat_ws(
                    " ",
                    *(F.get(words, start + offset) for offset in range(shingle_words))
                )
            )

        num_shingles = F.greatest(
            F.size(words) - (shingle_words - 1), F.least(F.size(words), F.lit(1))
        )
        return F.transform(index_range(num_shingles), hash_shingle_at)

    def combine_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("fingerprint").append_column(
                "fingerprint", _bitwise_majority(batch["fingerprint"])
            )

    shingled_df = df.drop("fingerprint").withColumn(
        "fingerprint", let(extract_words(lower_ascii(text_or_empty())), hash_shingles)
    )
    schema_df = df.drop("fingerprint", "text").withColumn(
        "fingerprint", F.lit(0).cast("long")
    )
    return shingled_df.drop("text").mapInArrow(combine_hashes, schema_df.schema)


@scoped
def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest id in
    the connected component. Fingerprints are deduplicated before the join, so exact duplicates generate no pairs.

    Null and empty texts have fingerprint 0 and are linked like any other. Rows sharing an id are grouped
    independently by their text, and a group with only null ids has a null ``component_id``. Other
    columns are dropped. Empty input returns an empty result.
    """
    grouped_df = _with_group_representatives(
        Corpus(documents), shingle_words, max_distance
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), FINGERPRINT_BITS // 4, "0"))
    return grouped_df.select(
        "doc_id",
        fingerprint_hex.alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


@scoped
def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, unchanged and with the smallest id, from each group of :func:`near_duplicate_groups`."""
    corpus = Corpus(documents)
    grouped_df = _with_group_representatives(corpus, shingle_words, max_distance)
    key_stats_df = grouped_df.groupBy("_doc").agg(
        F.expr("bool_and(_doc = leader._doc) AS leads"), F.count("*").alias("rows")
    )
    duplicate_keys = materialize(
        key_stats_df.where("rows > 1 OR NOT leads"),
        F.count_if("leads").alias("repeated"),
    )
    deduplicated_df = corpus.rows.join(duplicate_keys.frame, "_doc", "left_anti")
    if duplicate_keys.metrics["repeated"]:
        tied_rows_df = corpus.rows.join(
            duplicate_keys.frame.where("leads"), "_doc", "left_semi"
        )
        deduplicated_df = union_by_name(
            deduplicated_df,
            top_n_per_group(
                tied_rows_df, "_doc", 1, [F.to_json(F.struct(*corpus.other_columns))]
            ),
        )
    return corpus.restore(deduplicated_df)


def _with_group_representatives(
    corpus: Corpus, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``_doc``, ``doc_id`` and ``fingerprint``, plus its group's representative.

    The representative is given in ``leader``, a struct of its ``_doc`` and ``doc_id``.
    """
    fingerprints_df = materialize(
        compute_fingerprints(
            corpus.rows.select("_doc", "doc_id", "text"), shingle_words
        )
    ).frame
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(F.struct("_doc", "doc_id")).alias("first")
        )
    ).frame

    components_df = component_members(hamming_join(distinct_df, max_distance)).toDF(
        "fingerprint", "component"
    )
    linked_df = materialize(distinct_df.join(components_df, "fingerprint")).frame
    component_reps_df = skew_safe_join(
        linked_df,
        linked_df.groupBy("component").agg(F.min("first").alias("leader")),
        "component",
    )
    representatives_df = distinct_df.join(
        component_reps_df.select("fingerprint", "leader"), "fingerprint", "left"
    )
    return skew_safe_join(
        fingerprints_df,
        representatives_df.select(
            "fingerprint", F.coalesce("leader", "first").alias("leader")
        ),
        "fingerprint",
    )


def _bitwise_majority(hashes: pa.Array) -> pa.Array:
    """For each list of hashes, return the bits that are set in more than half of them."""
    lengths = hashes.value_lengths().to_numpy()
    nonempty_rows = np.flatnonzero(lengths)
    starts = lengths_to_offsets(lengths)[nonempty_rows]
    fingerprints = np.zeros(len(lengths), np.uint64)
    hash_bytes = hashes.flatten().to_numpy().view(np.uint8).reshape(-1, 8)
    for byte in range(8):
        byte_column = np.ascontiguousarray(hash_bytes[:, byte])
        for bit in range(8):
            bit_counts = np.add.reduceat(byte_column >> bit & 1, starts, dtype=np.int32)
            fingerprints[nonempty_rows] |= (
                bit_counts > lengths[nonempty_rows] // 2
            ).astype(np.uint64) << np.uint64(8 * byte + bit)
    return pa.array(fingerprints.view(np.int64))
