import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from edgeloom.llm import queries
from edgeloom.plans import get_reference_sql
from edgeloom.runtime.snapshots import materialize
from tests.comparison import assert_matches_sql
from tests.graphs import table
from tests.llm.corpora import documents, reference_token_ids, random_prose

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, kept string"
)


def test_each_stage_filters_previous_stage_output(spark, tmp_path, new_snapshots):
    rng = random.Random(18)
    long_text, banner, question, clean_text, null_id_text = (
        random_prose(rng, size) for size in (5000, 8, 20, 70, 70)
    )
    texts = {
        1: f"{banner}\n{long_text}",
        2: f"{clean_text}\n{banner[:-1]}",
        3: "too short",
        4: None,
        5: long_text,
        6: long_text.replace(" ", "  ", 5),
        7: f"{random_prose(rng, 60)} {question}",
        8: f"{long_text}\n{random_prose(rng, 49)}",
        None: null_id_text,
    }
    rows = [
        (doc_id, text, None, "made up", len(text or ""), "own")
        for doc_id, text in texts.items()
    ]
    table(spark, [*rows, rows[1]], SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    table(spark, [(1, question)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    docs_df = queries.read_table(spark, str(tmp_path))
    ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, str(tmp_path))).frame
        assert result_df.dtypes == docs_df.dtypes
        ids_per_stage.append(sorted(row.doc_id or 0 for row in result_df.collect()))
        docs_df = result_df
    assert ids_per_stage == [
        [0, 1, 2, 2, 5, 6, 7, 8],
        [0, 1, 2, 2, 6, 7],
        [0, 1, 2, 7],
        [0, 1, 2],
    ]
    assert docs_df.where("doc_id = 2").first() == (
        2,
        clean_text,
        None,
        "made up",
        len(clean_text),
        "own",
    )

    snapshots_before = new_snapshots()
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    token_counts = dict(packed_df.groupBy("doc_id").sum("length").collect())
    assert token_counts == dict(
        zip(
            (1, 2, None),
            map(len, reference_token_ids([texts[1], clean_text, null_id_text])),
        )
    )
    assert len(new_snapshots() - snapshots_before) == 1


@pytest.mark.parametrize(
    "stage, kept",
    [
        *zip(
            dict(corpus_pipeline.STAGES).values(),
            ([1, 1], [1, 1, 2, 3], [1, 2], *[[1, 1, 2, 3]] * 2),
        )
    ],
)
def test_each_stage_handles_nulls_duplicates_and_column_name_collisions(
    spark, small_data, stage, kept
):
    docs_df = documents(
        spark, [(1, random_prose(random.Random(32), 60))] * 2 + [(2, None), (3, "")]
    )
    docs_df = docs_df.withColumns(
        {
            name: F.lit(name)
            for name in ("_doc", "rows", "leads", "kept", "n_weak", "place", "ids")
        }
    )
    result_df = stage(spark, docs_df, small_data)
    assert sorted(row.doc_id for row in result_df.collect()) == kept
    assert stage is corpus_pipeline.pack or set(result_df.collect()) <= set(
        docs_df.collect()
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_restart_skips_completed_stages_unless_input_changed(
    spark, tmp_path, monkeypatch, capsys
):
    started_stages = []
    failing_predicates = ["doc_id > 1 AND assert_true(doc_id < 2) IS NULL"]

    def first_stage(spark, docs, data_dir):
        started_stages.append("first")
        return docs.where("doc_id > 0")

    def second_stage(spark, docs, data_dir):
        started_stages.append("second")
        return docs.where(
            failing_predicates.pop() if failing_predicates else "doc_id > 1"
        )

    def run_and_get_row_counts():
        corpus_pipeline.main([str(tmp_path), f"{tmp_path}/work"])
        return [int(line.split()[1]) for line in capsys.readouterr().out.splitlines()]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    spark.range(4).toDF("doc_id").write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    with pytest.raises(Exception, match="is not true"):
        run_and_get_row_counts()
    assert run_and_get_row_counts() == run_and_get_row_counts() == [
        3,
        2,
    ] and started_stages == ["first", "second", "second"]
    spark.range(4, 6).toDF("doc_id").write.parquet(
        f"{tmp_path}/documents.parquet", mode="append"
    )
    assert run_and_get_row_counts() == [5, 4]


@pytest.mark.parametrize("query", [queries.substring_dedup, queries.quality_verdicts])
def test_queries_match_reference_sql(spark, medium_data, query):
    assert (
        assert_matches_sql(
            query(spark, medium_data), get_reference_sql(query), medium_data
        )
        > 0
    )
