import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from edgeloom.llm import block_max
from edgeloom.llm.block_max import BlockMaxIndex
from edgeloom.llm.examples import NUM_FOLDS, TermSelectionConfig, choose_terms
from edgeloom.llm.queries import read_table, toxicity_scores
from edgeloom.llm.term_vectors import SparseVectors
from edgeloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.comparison import physical_plan
from tests.graphs import table
from tests.llm.corpora import documents, random_prose, with_edge_case_rows

# Made-up insults.
INSULTS = ["grobwort", "zifflehead", "quaggy"]
MATRICES = st.lists(st.lists(st.integers(0, 3), min_size=5, max_size=5), max_size=30)


def to_sparse_vectors(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseVectors(
        np.searchsorted(rows, np.arange(len(matrix) + 1)), terms, matrix[rows, terms]
    )


def labels(spark, rows):
    return table(spark, rows, "doc_id long, toxic int")


def generate_toxicity_examples(rng, count):
    """Generate texts of 100 random words, inserting one insult into every fifth text."""
    return [
        f"{random_prose(rng, 50)} {rng.choice(INSULTS) if n % 5 == 0 else ''} {random_prose(rng, 50)}"
        for n in range(count)
    ]


def test_block_max_index_matches_brute_force_search(monkeypatch):
    monkeypatch.setattr(block_max, "BLOCK_EXAMPLES", 4)
    monkeypatch.setattr(block_max, "CELLS_AT_ONCE", 100)

    # Multiples of 0.25 multiply and add without floating-point error, so ties are exact.
    @settings(deadline=None, max_examples=300)
    @given(MATRICES, MATRICES, st.integers(1, 6))
    def check(examples, queries, count):
        examples, queries = (
            np.array(rows).reshape(-1, 5) / 4 for rows in (examples, queries)
        )
        rows, cosines = BlockMaxIndex(to_sparse_vectors(examples)).nearest(
            to_sparse_vectors(queries), count
        )
        for actual, query_cosines in zip(
            map(zip, -cosines, rows), queries @ examples.T
        ):
            ranked = sorted(
                (-cosine, row) for row, cosine in enumerate(query_cosines) if cosine
            )
            assert list(actual) == (ranked + [(0, -1)] * count)[:count]

    check()


def test_block_max_pruning_skips_most_blocks():
    rng = np.random.default_rng(24)
    matrix = (rng.random((5000, 60)) < 0.05) * rng.exponential(size=(5000, 60))
    matrix[:, 0] = 0.1
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    index = BlockMaxIndex(to_sparse_vectors(matrix[200:]))
    _, cosines = index.nearest(to_sparse_vectors(matrix[:200]), 5)
    assert np.allclose(cosines, -np.sort(-matrix[:200] @ matrix[200:].T)[:, :5])
    assert index.opened < 200 * index.blocks / 3


def test_evidence_matches_reference_tf_idf_nearest_neighbours(spark):
    def count_terms(text):
        unspaced_scripts = r"\p{Han}\p{Hiragana}"
        words = regex.findall(
            rf"(?V1)[{unspaced_scripts}]|[[\p{{L}}\p{{N}}\p{{M}}]--[{unspaced_scripts}]]+",
            text or "",
        )
        words = ["".join(char.lower()[0] for char in word) for word in words]
        return Counter(
            words
            + [f"{word[:3]}*" for word in words if len(word) >= 3]
            + ["*"] * len(words)
        )

    def compute_tf_idf(text):
        term_freqs = {
            term: tf for term, tf in count_terms(text).items() if term in vocabulary
        }
        weights = {
            t: (1 + math.log(tf)) * (1 + math.log((len(rows) + 1) / (doc_freqs[t] + 1)))
            for t, tf in term_freqs.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    rng = random.Random(25)
    suffixes = ["É—one", "漢字", "WORDS"]
    train_texts = {
        -100 - n: f"{random_prose(rng, rng.randint(5, 40))} {rng.choice(suffixes)}"
        for n in range(150)
    }
    rows = with_edge_case_rows(
        [random_prose(rng, size) for size in (30, 1, 9, 200, 20_000)]
    ) + [*train_texts.items()]
    doc_freqs = Counter(term for _, text in rows for term in count_terms(text))
    vocabulary = {term for text in train_texts.values() for term in count_terms(text)}
    examples = {doc_id: compute_tf_idf(text) for doc_id, text in train_texts.items()}

    all_terms_config = TermSelectionConfig(
        stem_lengths=(3,), min_evidence=0, min_odds_ratio=1
    )
    result = score_toxicity(
        documents(spark, rows),
        labels(spark, [(n, n % 2) for n in train_texts]),
        4,
        all_terms_config,
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    for doc_id, text in rows:
        vector = compute_tf_idf(text)
        cosines = {
            n: sum(weight * vector.get(term, 0) for term, weight in other.items())
            for n, other in examples.items()
        }
        top_cosines = pytest.approx(
            sorted(filter(None, cosines.values()), reverse=True)[:4]
        )
        row = next(
            row
            for row in result
            if row.doc_id == doc_id
            and [hit.cosine for hit in row.evidence] == top_cosines
        )
        assert [
            cosines[hit.doc_id] for hit in row.evidence
        ] == top_cosines and 0 <= row.score <= 1
        assert all(
            (hit.n_examples, hit.toxic_share) == (1, hit.doc_id % 2)
            for hit in row.evidence
        )
        vector.pop("*", None)
        assert [vector[term] for term in row.terms] == pytest.approx(
            sorted(vector.values(), reverse=True)[:5]
        )


def test_insults_are_detected_anywhere_and_near_duplicates_do_not_bias_benign_terms(
    spark,
):
    rng = random.Random(26)
    spam = random_prose(rng, 200).split()
    near_duplicates = [
        " ".join([*spam[:n], random_prose(rng, 1), *spam[n + 1 :], "quaggy"])
        for n in range(150)
    ]
    rows = [
        *enumerate(generate_toxicity_examples(rng, 500)),
        *enumerate(near_duplicates, 1000),
    ]
    rows += [(-1, f"{random_prose(rng, 30_000)} {'“GROBWORTS” ' * 300}")]
    rows += [(-2, " ".join(spam[:50])), (-3, None), (-4, rows[0][1])]
    label_rows = [(n, int(n % 5 == 0 or n >= 1000)) for n, _ in rows if n >= 200] + [
        (200, 0),
        (201, None),
        (None, 1),
    ]
    result = {
        row.doc_id: row
        for row in score_toxicity(
            documents(spark, rows), labels(spark, label_rows)
        ).collect()
    }
    assert {n for n in result if n < 200 and result[n].score >= 0.5} == {
        -1,
        -4,
        *range(0, 200, 5),
    }
    assert result[-1].terms == ["grobw*"] and all(
        hit.toxic_share for hit in result[-1].evidence
    )
    assert [(hit.toxic_share, hit.cosine) for hit in result[-2].evidence] == [(0, 1)]
    assert result[-3].evidence == [] and result[-4].score == result[0].score


def test_passage_scores_locate_toxicity_in_long_text(spark):
    rng = random.Random(29)
    long_text = f"{random_prose(rng, 20_030)} {INSULTS[1]} {random_prose(rng, 9_970)}"
    rows = [
        *enumerate(generate_toxicity_examples(rng, 200)),
        (-1, long_text),
        (-2, None),
        (-3, random_prose(rng, 100)),
        (None, " "),
        (None, " "),
    ]
    labels_df = labels(spark, [(n, int(n % 5 == 0)) for n in range(200)])
    result = score_toxicity(
        documents(spark, rows), labels_df, passage_words=100
    ).collect()
    starts = {
        doc_id: sorted(row.first_word for row in result if row.doc_id == doc_id)
        for doc_id in (-1, -2, -3, None)
    }
    assert starts == {-1: [*range(0, 29_951, 50)], -2: [0], -3: [0], None: [0, 0]}
    toxic_passages = {
        (row.doc_id, row.first_word) for row in result if row.score >= 0.5
    }
    assert toxic_passages == {
        (-1, 19_950),
        (-1, 20_000),
        *((n, start) for n in range(0, 200, 5) for start in (0, 50)),
    }


def test_saved_model_reproduces_scores_in_batch_and_streaming(
    spark, tmp_path, new_snapshots
):
    rows = [
        *enumerate(generate_toxicity_examples(random.Random(30), 200))
    ] + with_edge_case_rows(generate_toxicity_examples(random.Random(31), 6))
    corpus_df = documents(spark, rows)
    labels_df = labels(spark, [(n, int(n % 5 == 0)) for n in range(150)])
    params = {"neighbours": 4, "choice": TermSelectionConfig(stem_lengths=(3, 4))}
    assert (
        fit_toxicity(corpus_df, labels_df, **params).save(spark, f"{tmp_path}/model")
        == 1
    )
    model = ToxicityModel.load(spark, f"{tmp_path}/model")
    scored_df = model.score(
        corpus_df.withColumns({"score": F.lit("own"), "terms": F.lit(0)})
    )
    assert "Exchange" not in physical_plan(scored_df) and not new_snapshots()
    expected = sorted(
        map(repr, score_toxicity(corpus_df, labels_df, **params).collect())
    )
    assert sorted(map(repr, scored_df.collect())) == expected
    assert model.score(corpus_df.limit(0)).collect() == []

    # The stream stops after the first batch and restarts from its checkpoint for the second.
    for batch in (rows[:70], rows[70:]):
        documents(spark, batch).write.mode("append").parquet(f"{tmp_path}/arriving")
        stream_df = spark.readStream.schema(corpus_df.schema).parquet(
            f"{tmp_path}/arriving"
        )
        writer = model.score(stream_df).writeStream.trigger(availableNow=True)
        assert writer.start(
            f"{tmp_path}/scores", checkpointLocation=f"{tmp_path}/progress"
        ).awaitTermination(300)
    assert (
        sorted(map(repr, spark.read.parquet(f"{tmp_path}/scores").collect()))
        == expected
    )


def test_model_without_examples_can_be_saved_and_loaded(spark, tmp_path):
    fit_toxicity(
        documents(spark, []),
        labels(spark, []),
        choice=TermSelectionConfig(stem_lengths=()),
    ).save(spark, str(tmp_path))
    result = (
        ToxicityModel.load(spark, str(tmp_path))
        .score(documents(spark, [(1, "a b c"), (None, None)]), 2)
        .collect()
    )
    assert [(row.score, row.evidence) for row in result] == [
        (pytest.approx(0.25), [])
    ] * 3


def select_terms_in_passes(examples, config):
    """Return the expected selected terms for examples given as (word set, label) pairs."""

    def sum_xlogx(*counts):
        return sum(count * math.log(count) for count in counts if count)

    selected = {"*"}
    for pass_idx in range(config.passes):
        class_counts, toxic_terms = Counter(label for _, label in examples), set()
        doc_freqs = Counter(
            (word, label) for words, label in examples for word in words
        )
        for word in {word for word, _ in doc_freqs}:
            a = doc_freqs[word, 1]
            b = doc_freqs[word, 0]
            c = class_counts[1] - doc_freqs[word, 1]
            d = class_counts[0] - doc_freqs[word, 0]
            g_statistic = 2 * (
                sum_xlogx(a, b, c, d, len(examples))
                - sum_xlogx(a + b, c + d, a + c, b + d)
            )
            odds_ratio = (a + 0.5) * (d + 0.5) / (b + 0.5) / (c + 0.5)
            if (
                g_statistic >= config.min_evidence
                and max(odds_ratio, 1 / odds_ratio) >= config.min_odds_ratio
            ):
                if odds_ratio > 1 and a > min(pass_idx, 1):
                    toxic_terms.add(word)
                elif not pass_idx:
                    selected.add(word)
        selected |= toxic_terms
        examples = [
            (words, label)
            for words, label in examples
            if not (label and words & toxic_terms)
        ]
    return selected


def test_later_passes_select_rare_insults_without_leaking_held_out_fold(spark):
    rng = random.Random(28)
    config = TermSelectionConfig(stem_lengths=())
    suffixes = (
        [INSULTS[0]] * 80
        + [INSULTS[1]] * 4
        + [INSULTS[2]] * 2
        + [""]
        + ["polite"] * 150
        + [""] * 150
    )
    rows = [
        (f"{random_prose(rng, 12)} {suffix}", int(n < 87), n % NUM_FOLDS)
        for n, suffix in enumerate(suffixes)
    ] + [("", 0, 0)]
    examples_df = table(spark, rows, "text string, label int, fold long").repartition(3)
    terms, selection_masks = choose_terms(examples_df, config)
    for held_out_fold, mask in enumerate(selection_masks):
        train_examples = [
            ({*regex.findall(r"\w+", text.lower())}, label)
            for text, label, fold in rows
            if fold != held_out_fold
        ]
        assert set(terms.filter(mask).to_pylist()) == select_terms_in_passes(
            train_examples, config
        )
    assert set(terms.filter(selection_masks[NUM_FOLDS]).to_pylist()) == {
        "*",
        "polite",
        *INSULTS,
    }

    terms, selection_masks = choose_terms(
        examples_df, TermSelectionConfig(stem_lengths=(), passes=1)
    )
    assert set(terms.filter(selection_masks[NUM_FOLDS]).to_pylist()) == {
        "*",
        "polite",
        INSULTS[0],
    }


@pytest.mark.parametrize(
    "bound, most",
    [({"max_examples": 7}, 7), ({"max_postings": 450}, 4), ({"max_examples": 0}, 0)],
)
def test_size_limits_cap_examples_but_not_scored_rows(spark, bound, most):
    df = documents(
        spark, [*enumerate(generate_toxicity_examples(random.Random(27), 40))]
    )
    all_words_config = TermSelectionConfig(
        stem_lengths=(), min_evidence=0, min_odds_ratio=1
    )
    result = score_toxicity(
        df,
        df.selectExpr("doc_id", "doc_id % 5 = 0 AS toxic"),
        3,
        all_words_config,
        **bound,
    ).collect()
    assert (
        len(result) == 40
        and len({hit.doc_id for row in result for hit in row.evidence}) == most
    )
    assert most or [row.score for row in result] == pytest.approx([0.25] * 40)


def test_held_out_scores_are_accurate_and_calibrated_without_label_leakage(
    spark, data_root, tmp_path
):
    # Smaller scale factors have only a handful of toxic documents in the held-out set.
    data_dir = f"{data_root}/sf0.1"
    true_labels = dict(
        read_table(spark, data_dir, "labels").select("doc_id", "toxic").collect()
    )
    result = toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in result
    )
    eval_pairs = [
        (row, true_labels[row.doc_id])
        for row in result
        if row.held_out and row.doc_id in true_labels
    ]
    assert np.mean([row.predicted == toxic for row, toxic in eval_pairs]) >= 0.98
    assert np.mean([row.predicted for row, toxic in eval_pairs if toxic]) >= 0.9
    assert (
        np.mean([(row.score - toxic) ** 2 for row, toxic in eval_pairs])
        <= np.var([toxic for _, toxic in eval_pairs]) / 3
    )

    is_held_out = (
        F.col("doc_id").isin([row.doc_id for row, _ in eval_pairs]).cast("int")
    )
    flipped_labels_df = read_table(spark, data_dir, "labels").withColumn(
        "toxic", F.col("toxic").bitwiseXOR(is_held_out)
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, data_dir).select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(toxicity_scores(spark, str(tmp_path)).collect()) == sorted(result)
