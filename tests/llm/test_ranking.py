import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgeloom.llm import ranking
from edgeloom.llm.fp_tree import DocumentTree, _build_child_lists
from edgeloom.llm.queries import ranked_documents
from edgeloom.llm.ranking import rank_documents
from edgeloom.llm.term_vectors import SparseVectors
from edgeloom.plans import get_reference_sql
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.graphs import table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    rank,
    with_edge_case_rows,
)

TERM_LISTS = st.lists(st.lists(st.integers(0, 5), max_size=8), min_size=1, max_size=40)


def build_count_vectors(term_lists):
    row_indices = np.array(
        [row for row, terms in enumerate(term_lists) for _ in terms], np.int64
    )
    return SparseVectors.counted(
        len(term_lists),
        row_indices,
        np.array([term for terms in term_lists for term in terms], np.int64),
    )


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_ranking(rows, items, count):
    doc_term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in rows if terms(text)
    ]
    n_docs = len(doc_term_freqs)
    total_terms = sum(term_freq.total() for _, term_freq in doc_term_freqs)
    doc_freq = Counter(term for _, term_freq in doc_term_freqs for term in term_freq)

    def bm25_score(query_terms, term_freq):
        length_norm = 75 + 25 * term_freq.total() * n_docs // total_terms
        idf_weights = (
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            for term in query_terms
        )
        return sum(
            idf
            * (10**9 * term_freq[term] // (1000 * term_freq[term] + 12 * length_norm))
            for term, idf in zip(query_terms, idf_weights)
        )

    terms_by_item = defaultdict(list)
    for item_id, text in set(items):
        terms_by_item[item_id] += terms(text)
    for item_id in terms_by_item:
        hits = [
            (doc_id, score)
            for doc_id, term_freq in doc_term_freqs
            if (score := bm25_score(terms_by_item[item_id], term_freq))
        ]
        top_hits = sorted(hits, key=lambda hit: (-hit[1], rank(hit[0])))[:count]
        yield from (
            (item_id, position, *hit) for position, hit in enumerate(top_hits, 1)
        )


def test_documents_with_common_prefix_share_tree_path():
    assert _build_child_lists(
        build_count_vectors([[0, 1, 2], [3], [0, 1, 3], [0], [0, 1, 2]])
    ) == [[0, 4], [5, 2], [3, 6], [7, 1]]


@settings(deadline=None, max_examples=300)
@given(TERM_LISTS, TERM_LISTS, st.integers(1, 5), st.sampled_from([1, 1_000_000]))
def test_tree_search_matches_exhaustive_scoring(docs, queries, count, min_score):
    length_norms = [75 + 10 * (len(doc) % 3) for doc in docs]
    tree = DocumentTree(build_count_vectors(docs), np.array(length_norms), 6)
    expected = []
    for query_index, query_terms in enumerate(queries):
        term_freqs = (map(doc.count, query_terms) for doc in docs)
        term_scores = (
            [10**9 * tf // (1000 * tf + 12 * norm) for tf in tfs]
            for tfs, norm in zip(term_freqs, length_norms)
        )
        top_hits = sorted(
            (-score, row)
            for row, score in enumerate(map(sum, term_scores))
            if score >= min_score
        )[:count]
        expected += [(query_index, row, -score) for score, row in top_hits]
    assert [
        *zip(
            *tree.search(
                build_count_vectors(queries), np.full(len(queries), min_score), count
            )
        )
    ] == expected


def test_score_bounds_prune_most_tree_nodes():
    rng = np.random.default_rng(22)
    doc_vectors = build_count_vectors(
        [np.minimum(rng.zipf(1.3, 40), 2000).tolist() for _ in range(4000)]
    )
    query_vectors = doc_vectors.take(slice(0, 20))
    idf = (1000 * np.log(4001 / np.maximum(np.bincount(doc_vectors.terms), 1))).astype(
        np.int64
    )
    tree = DocumentTree(doc_vectors, np.full(4000, 100), 2001)
    tree.search(
        SparseVectors(
            query_vectors.bounds, query_vectors.terms, idf[query_vectors.terms]
        ),
        np.ones(20, np.int64),
        3,
    )
    assert tree.visits < 20 * tree.nodes / 2


@pytest.mark.parametrize(
    "block_terms, team_terms, tree_cells", [(10**6, 8192, 1 << 23), (60, 100, 500)]
)
def test_rankings_match_brute_force_regardless_of_size_limits(
    spark, monkeypatch, block_terms, team_terms, tree_cells
):
    monkeypatch.setattr(ranking, "TERMS_PER_TEAM", team_terms)
    monkeypatch.setattr(ranking, "CELLS_PER_TREE", tree_cells)
    rng = random.Random(23)

    def random_text(size):
        numbers = (int(rng.paretovariate(0.7)) for _ in range(size))
        return "".join(
            f"{rng.choice('wWéÉ')}{number}{rng.choice(' _-@')}" for number in numbers
        )

    rows = with_edge_case_rows(
        [random_text(rng.randint(1, 60)) for _ in range(200)]
        + ["w1 tie"] * 40
        + ["w2 " * 70_000]
    )
    rows += [(None, "last tie"), (2**63 - 1, "last tie"), (-(2**63), "last tie")]
    items = [
        *enumerate(
            [random_text(size) for size in range(1, 16)]
            + EDGE_CASE_TEXTS
            + ["TIE", "last", "unknown", "w2 " * 500]
        )
    ]
    items += [items[3], (4, "tie"), (None, random_text(4))]
    result_df = rank_documents(
        documents(spark, rows),
        table(spark, items, "item_id long, text string"),
        7,
        block_terms,
    )
    assert_same_rows(result_df, brute_force_ranking(rows, items, 7))


def test_zero_weight_term_or_empty_input_returns_no_results(spark):
    docs_df = documents(spark, [(doc_id, "everywhere") for doc_id in range(600)])
    assert (
        rank_documents(docs_df, docs_df.toDF("item_id", "text").limit(1)).collect()
        == []
    )
    assert (
        rank_documents(docs_df, docs_df.toDF("item_id", "text").limit(0)).collect()
        == []
    )
    assert (
        rank_documents(docs_df.limit(0), docs_df.toDF("item_id", "text")).collect()
        == []
    )


def test_query_matches_reference_sql(spark, medium_data):
    assert (
        assert_matches_sql(
            ranked_documents(spark, medium_data),
            get_reference_sql(ranked_documents),
            medium_data,
        )
        > 0
    )
