import inspect
import random

import numpy as np
import pytest

from edgeloom.llm.cli import _build_parser, main
from edgeloom.llm.records import read_records
from edgeloom.llm.tokenizer import TOKEN_ID_DTYPE
from tests.llm.corpora import (
    documents,
    reference_token_ids,
    random_prose,
    tokenizer_path,
)

TEXTS = [random_prose(random.Random(seed), 20) for seed in range(2)]


@pytest.fixture
def corpus(spark, tmp_path):
    documents(spark, [*enumerate(TEXTS)]).write.parquet(f"{tmp_path}/documents")
    return f"{tmp_path}/documents"


@pytest.mark.parametrize(
    "command",
    [
        "quality --report",
        "licenses",
        "lines --max-edits 1 --chars-per-edit 9 --report",
        "passages --window 9",
        "near-dedup --shingle-words 2 --max-distance 1",
        "decontaminate --benchmark items --window 9 --report",
        "chat --trained-roles assistant tool",
        "count-tokens --sections sentences --rule last_character",
        "toxicity --labels labels --neighbours 3 --max-examples 9",
        "fit-toxicity --labels labels --neighbours 3 --max-examples 9",
        "apply-toxicity --model model --passage-words 9",
        "search --items items --count 3",
        "align --tokenizers a.json b.model",
        "map-vocabulary",
    ],
)
def test_options_match_operator_signature(command):
    name, *flags = command.split()
    options = vars(_build_parser().parse_args([name, "in", "out", *flags]))
    operator, source, _ = (options.pop(key) for key in ("operator", "input", "output"))
    assert len(
        inspect.signature(operator).bind(source, **options).arguments
    ) == 1 + len(options)


def test_filter_command_drops_rows_or_reports_all_rows(
    spark, corpus, tmp_path, new_snapshots
):
    documents(spark, [(7, TEXTS[0])]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/items"
    )
    main(
        [
            "decontaminate",
            corpus,
            f"{tmp_path}/clean",
            "--benchmark",
            f"{tmp_path}/items",
        ]
    )
    main(
        [
            "decontaminate",
            corpus,
            f"{tmp_path}/found",
            "--benchmark",
            f"{tmp_path}/items",
            "--report",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/clean").collect() == [(1, TEXTS[1])]
    assert dict(
        spark.read.parquet(f"{tmp_path}/found").select("doc_id", "item_ids").collect()
    ) == {0: [7], 1: []}
    assert not new_snapshots()


def test_encoding_commands_accept_tokenizer_and_end_id(spark, corpus, tmp_path):
    expected = [[*ids[:-1], 9] for ids in reference_token_ids(TEXTS)]
    main(
        [
            "records",
            corpus,
            f"{tmp_path}/records",
            "--tokenizer",
            tokenizer_path(),
            "--end-id",
            "9",
        ]
    )
    records = sorted(read_records(spark, f"{tmp_path}/records").collect())
    assert [
        np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist() for row in records
    ] == expected
    main(["pack", corpus, f"{tmp_path}/packed", "--capacity", "512", "--end-id", "9"])
    (sequence,) = spark.read.parquet(f"{tmp_path}/packed").collect()
    assert np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist() == [
        token_id for doc_id in sequence.doc_ids for token_id in expected[doc_id]
    ]


def test_saved_model_and_index_are_usable_by_downstream_commands(
    spark, corpus, tmp_path
):
    spark.read.parquet(corpus).selectExpr("doc_id", "doc_id AS toxic").write.parquet(
        f"{tmp_path}/labels"
    )
    main(
        ["fit-toxicity", corpus, f"{tmp_path}/model", "--labels", f"{tmp_path}/labels"]
    )
    main(
        ["apply-toxicity", corpus, f"{tmp_path}/scores", "--model", f"{tmp_path}/model"]
    )
    assert [
        row.evidence[0].n_examples
        for row in spark.read.parquet(f"{tmp_path}/scores").collect()
    ] == [2, 2]
    main(["index-links", corpus, f"{tmp_path}/index"])
    main(
        ["align-against", corpus, f"{tmp_path}/judged", "--corpus", f"{tmp_path}/index"]
    )
    alignment_rows = spark.read.parquet(f"{tmp_path}/judged").collect()
    assert [
        (row.n_unseen, row.count_sum >= row.n_links > 0) for row in alignment_rows
    ] == [(0, True)] * 2
