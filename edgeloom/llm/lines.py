"""Remove exact and near-duplicate lines across a corpus, using only Spark expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.documents import Corpus
from edgeloom.llm.edit_join import later_variants
from edgeloom.llm.expressions import WHITESPACE_PATTERN, WORD_PATTERN, index_range, let
from edgeloom.operators.tables import union_by_name
from edgeloom.runtime.skew import skew_safe_join
from edgeloom.runtime.snapshots import materialize, scoped

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"


@scoped
def remove_repeated_lines(
    documents: DataFrame, max_edits: int = 2, chars_per_edit: int = 10
) -> DataFrame:
    """Remove every line within a small edit distance of an earlier line in the corpus.

    Lines are split on line feeds and ordered by ``doc_id`` and then line number, so duplicates within a
    document are removed too. Comparisons use the original input, so a removed line can still cause later
    lines to be removed. Two lines may differ by one edit per full ``chars_per_edit`` characters of the
    shorter line, up to ``max_edits``. Blank lines are kept.

    The result contains the deduplicated ``text``; ``n_lines``, the number of non-blank input lines;
    ``n_exact`` and ``n_near``, the numbers of exact and near duplicates removed; and ``removed_lines``,
    their 0-based line numbers.

    Null text stays null. Identical rows count as one document, different texts with the same ID are
    ordered by hash, and null IDs sort last. Other columns pass through unless an output column
    overwrites them. Empty input returns an empty result.
    """
    if chars_per_edit < 1:
        raise ValueError("chars_per_edit must be positive")
    corpus = Corpus(documents)
    output_columns = {
        "n_lines": F.coalesce(
            F.array_size(F.filter(F.split("text", "\n"), _has_words)), F.lit(0)
        ).cast("long"),
        "n_exact": F.coalesce("n_exact", F.lit(0)),
        "n_near": F.coalesce("n_near", F.lit(0)),
        "removed_lines": F.coalesce("removed_lines", F.array()),
    }
    annotated_df = corpus.with_facts(
        _find_lines_to_remove(corpus, max_edits, chars_per_edit)
    )
    return corpus.restore(
        annotated_df.withColumns(
            {"text": _text_without_removed_lines(), **output_columns}
        ),
        *output_columns,
    )


def drop_repeated_lines(
    documents: DataFrame, min_words: int = 1, **options: int
) -> DataFrame:
    """Apply :func:`remove_repeated_lines` to the text and drop rows that it shortens to fewer than ``min_words`` words."""
    corpus = Corpus(documents)
    deduplicated_df = remove_repeated_lines(corpus.rows, **options)
    has_min_words = F.col("text").rlike(
        rf"\A(?:{WHITESPACE_PATTERN}*+{WORD_PATTERN}+){{{min_words}}}"
    )
    return corpus.restore(
        deduplicated_df.where(F.expr("n_exact + n_near = 0") | has_min_words)
    )


def _find_lines_to_remove(
    corpus: Corpus, max_edits: int, chars_per_edit: int
) -> DataFrame:
    """Return one row per ``_doc`` with lines to remove. Lines are deduplicated first so each is joined only once."""
    lines_df = corpus.texts().select(
        "_doc", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    lines_df = lines_df.where(_has_words(F.col("line"))).select(
        F.struct("_doc.id", "_doc.version", "number").alias("id"),
        "line",
        F.unhex(F.md5("line")).alias("digest"),
    )
    grouped_df = lines_df.groupBy("digest").agg(
        *map(F.expr, ("min(id) AS id", "first(line) AS line", "count(*) AS n"))
    )
    distinct_lines_df = materialize(grouped_df, free_shuffles=True).frame

    first_occurrences_df = distinct_lines_df.where("n > 1").select(
        "digest", F.col("id").alias("first")
    )
    exact_duplicates_df = skew_safe_join(
        lines_df.drop("line"), first_occurrences_df, "digest"
    ).where(F.col("id") != F.col("first"))
    near_duplicates_df = _find_near_duplicate_lines(
        distinct_lines_df, max_edits, chars_per_edit
    )
    duplicates_df = (
        exact_duplicates_df.selectExpr("id", "true AS is_exact")
        .union(near_duplicates_df.selectExpr("id", "false"))
        .distinct()
    )
    removals_df = duplicates_df.groupBy(
        F.struct("id.id", "id.version").alias("_doc")
    ).agg(
        F.expr("count_if(is_exact) AS n_exact"),
        F.expr("count_if(NOT is_exact) AS n_near"),
        F.sort_array(F.collect_list("id.number")).alias("removed_lines"),
    )
    return materialize(removals_df, free_shuffles=True).frame


def _find_near_duplicate_lines(
    lines_df: DataFrame, max_edits: int, chars_per_edit: int
) -> DataFrame:
    """Return the ID of the later line in each near-duplicate pair, using one join per length-based edit threshold."""
    lines_df, length, duplicate_dfs = (
        lines_df.select("id", "line"),
        F.length("line"),
        [lines_df.select("id").limit(0)],
    )
    for edits in range(max_edits, 0, -1):
        duplicate_dfs.append(
            later_variants(lines_df.where(length >= edits * chars_per_edit), edits)
        )
        if edits > 1:
            # At the next lower threshold, the longer line of a pair has at most edits - 1 extra characters.
            lines_df = materialize(
                lines_df.where(length < edits * chars_per_edit + edits - 1)
            ).frame
    return union_by_name(*duplicate_dfs)


def _has_words(text: Column) -> Column:
    return F.ltrim(text, F.lit(WHITESPACE_CHARS)) != ""


def _text_without_removed_lines() -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(index_range(F.size(lines)), "removed_lines"),
            lambda line_number: lines[line_number],
        )

    deduplicated_text = F.concat_ws(
        "\n", let(F.split("text", "\n"), get_remaining_lines)
    )
    return F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(
        deduplicated_text
    )
