"""DataFrame-level contract tests for all operators: empty input, pass-through columns and query plans."""

import pickle
import random
import re

import pytest
from pyspark.sql import functions as F

from edgeloom.llm.alignment import score_alignments
from edgeloom.llm.decontamination import drop_contaminated, find_contamination
from edgeloom.llm.licenses import scan_licenses
from edgeloom.llm.lines import drop_repeated_lines, remove_repeated_lines
from edgeloom.llm.packing import pack_documents
from edgeloom.llm.quality import BASE_RULES, drop_low_quality, judge_quality
from edgeloom.llm.ranking import rank_documents
from edgeloom.llm.records import read_records, write_records
from edgeloom.llm.simhash import drop_near_duplicates, near_duplicate_groups
from edgeloom.llm.substrings import remove_repeated_passages
from edgeloom.llm.token_counts import count_tokens
from edgeloom.llm.toxicity import score_toxicity
from edgeloom.runtime import snapshots
from edgeloom.runtime.storage import scratch_path
from tests.comparison import assert_same_rows
from tests.graphs import table
from tests.llm.corpora import documents, random_prose, random_chinese_text

CONFLICTING_COLUMN_NAMES = "_doc _own_2 id key start line words removed kept N_WORDS n_exact contaminated fingerprint place a.b".split()
CONFLICTING_COLUMN_NAMES += "block slot groups label score terms item rank".split()


def items(rows):
    return table(
        rows.sparkSession,
        [(1, random_prose(random.Random(0), 20))],
        "item_id long, text string",
    )


def through_records(rows):
    path = scratch_path(rows.sparkSession, "records")
    write_records(rows, path)
    return read_records(rows.sparkSession, path)


# Name -> (operator, conflicting columns it overwrites). None means the operator does not pass extra columns through.
OPERATORS = {
    "passages": (remove_repeated_passages, {"removed", "N_WORDS"}),
    "quality": (lambda rows: judge_quality(rows, BASE_RULES), {"kept"}),
    "quality filter": (lambda rows: drop_low_quality(rows, BASE_RULES), set()),
    "records": (through_records, None),
    "contamination": (
        lambda rows: find_contamination(rows, items(rows)),
        {"contaminated"},
    ),
    "contamination filter": (lambda rows: drop_contaminated(rows, items(rows)), set()),
    "lines": (remove_repeated_lines, {"n_exact"}),
    "lines filter": (drop_repeated_lines, set()),
    "simhash": (near_duplicate_groups, None),
    "simhash filter": (drop_near_duplicates, set()),
    "licences": (scan_licenses, {"N_WORDS", "score"}),
    "packing": (pack_documents, None),
    "token counts": (count_tokens, None),
    "alignment": (score_alignments, None),
    "toxicity": (
        lambda rows: score_toxicity(
            rows, rows.withColumn("toxic", F.col("doc_id") % 2)
        ),
        None,
    ),
    "ranking": (
        lambda rows: rank_documents(
            rows, rows.withColumn("item_id", F.col("doc_id")), count=1
        ),
        None,
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_column_conflicts_empty_input_and_query_plans(
    spark, monkeypatch, stored_plans, name
):
    def checked_broadcast(value, broadcast=spark.sparkContext.broadcast):
        assert b"edgeloom" not in pickle.dumps(value)
        return broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", checked_broadcast)
    operator, overwritten_columns = OPERATORS[name]
    rng = random.Random(17)
    df = documents(spark, [(doc_id, random_prose(rng, 60)) for doc_id in range(3)])
    df = df.select(
        "*",
        *(F.lit(column).alias(column) for column in CONFLICTING_COLUMN_NAMES),
        F.lit(None).cast("int").alias("no"),
    )
    result = operator(df)
    collected = result.collect()
    assert sorted(row.doc_id for row in collected) == [0, 1, 2]
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    if overwritten_columns is not None:
        assert all(
            row[column] == column
            for row in collected
            for column in set(CONFLICTING_COLUMN_NAMES) - overwritten_columns
        )
        assert overwritten_columns or result.columns == df.columns

    plans = "\n".join(stored_plans(result))
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plans)
    if name.startswith(("quality", "lines", "licences")):
        assert not re.search("Python|Pandas|Arrow", plans)

    empty_result = operator(df.where("doc_id < 0"))
    assert empty_result.dtypes == result.dtypes and empty_result.collect() == []


@pytest.mark.parametrize(
    "name",
    ["passages", "lines", "simhash", "packing", "alignment", "toxicity", "ranking"],
)
def test_results_are_unchanged_when_shuffle_output_is_lost_after_each_step(
    spark, monkeypatch, name
):
    def observe_with_shuffle_loss(frame, metrics, observe=snapshots._observe):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return observe(frame, metrics)

    spark_env, (operator, _) = (
        spark._jvm.org.apache.spark.SparkEnv.get(),
        OPERATORS[name],
    )
    text = random_prose(random.Random(19), 500)
    df = documents(spark, [(1, text), (2, f"{text}x"), (3, text)])
    # Add a synthetic row ending in invalid UTF-8 to check that no operator fails on it.
    df = df.union(
        df.where("doc_id = 1").selectExpr("4", "text || string(x'FFC3')")
    ).repartition(2, "doc_id")
    expected = operator(df).collect()
    monkeypatch.setattr(snapshots, "_observe", observe_with_shuffle_loss)
    assert_same_rows(operator(df), expected)


@pytest.mark.parametrize("name", [name for name in OPERATORS if "filter" not in name])
def test_multi_megabyte_text_is_processed_without_truncation(spark, name):
    rng = random.Random(34)
    long_text = f"{random_prose(rng, 300_000)}\n{random_chinese_text(rng, 100_000)}"
    suffix = f"{random_prose(random.Random(0), 60)} MIT License"
    df = documents(spark, [(1, suffix), (2, f"{long_text}\n{suffix}"), (3, None)])
    check_exprs = {
        "passages": "max(n_removed) = 62",
        "quality": "bool_and(kept)",
        "records": "max(n_tokens) > 1000000",
        "contamination": "bool_and(contaminated)",
        "lines": "max(n_exact) = 1",
        "simhash": "max(component_id) = 2",
        "licences": "max(last_word) = 300061",
        "packing": "sum(length) > 1000000",
        "token counts": "sum(n_tokens) = max(doc_tokens) AND count(*) = 3",
        "alignment": "max(n_a) > 1000000",
        "toxicity": "max(size(evidence)) = 1",
        "ranking": "max(item_id) = 2",
    }
    assert (
        OPERATORS[name][0](df)
        .where("doc_id = 2")
        .selectExpr(check_exprs[name])
        .first()[0]
    )
