import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgeloom.llm.batches import lengths_to_offsets
from edgeloom.llm.fm_index import CompressedWaveletTree, FMIndex, OrderedWaveletTree
from edgeloom.llm.queries import substring_dedup
from edgeloom.llm.substrings import remove_repeated_passages
from tests.comparison import assert_same_rows, physical_plan
from tests.llm.corpora import documents, random_prose, rank, with_edge_case_rows, words

TEXTS_WITH_DOC_IDS = st.lists(
    st.tuples(st.integers(0, 4), st.text("abc", max_size=24)), min_size=1, max_size=7
)


def expected_retained_words(rows, window):
    min_ranks = {}
    for doc_id, text in rows:
        doc_words = words(text)
        for start in range(len(doc_words) - window + 1):
            ngram = tuple(doc_words[start : start + window])
            min_ranks[ngram] = min(min_ranks.get(ngram, rank(None)), rank(doc_id))
    for doc_id, text in rows:
        doc_words, removed = words(text), set()
        for start in range(len(doc_words) - window + 1):
            if min_ranks[tuple(doc_words[start : start + window])] < rank(doc_id):
                removed.update(range(start, start + window))
        yield doc_id, len(doc_words), sorted(removed), [
            word for pos, word in enumerate(doc_words) if pos not in removed
        ]


def to_arrays(docs):
    symbols = np.array(
        [ord(char) - ord("a") for _, text in docs for char in text], np.int32
    )
    return (
        symbols,
        lengths_to_offsets(np.array([len(text) for _, text in docs])),
        np.array([doc_id for doc_id, _ in docs]),
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), max_size=200), st.integers(0, 9), st.data())
def test_wavelet_tree_rank_and_any_below_match_brute_force(values, value, data):
    low, high = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    compressed, ordered = (
        cls(np.array(values, np.int32), 10)
        for cls in (CompressedWaveletTree, OrderedWaveletTree)
    )
    assert compressed.rank(np.array([value]), np.array([high])) == values[:high].count(
        value
    )
    assert ordered.any_below(np.array([value]), np.array([[low], [high]])) == any(
        v < value for v in values[low:high]
    )


@pytest.mark.parametrize("skew", [1.1, 1.5, 60])
def test_compressed_tree_has_exact_ranks_and_size_within_one_bit_of_entropy(skew):
    rng = np.random.default_rng(3)
    _, values, counts = np.unique(
        rng.zipf(skew, 50_000), return_inverse=True, return_counts=True
    )
    tree = CompressedWaveletTree(values, len(counts))
    assert tree.bits <= (counts * np.log2(len(values) / counts)).sum() + len(values)
    queries = rng.choice(values, 300)
    positions = rng.integers(0, len(values) + 1, (2, 300))
    expected = [
        [np.count_nonzero(values[:end] == value) for value, end in zip(queries, row)]
        for row in positions
    ]
    assert tree.rank(queries, positions).tolist() == expected


@settings(deadline=None, max_examples=200)
@given(TEXTS_WITH_DOC_IDS, st.integers(1, 6))
def test_matching_statistics_and_long_matches_equal_brute_force(docs, threshold):
    symbols, offsets, doc_ids = to_arrays(docs)
    index = FMIndex(symbols, offsets, doc_ids, alphabet=3)
    expected = {}
    for text_idx, (doc_id, text) in enumerate(docs):
        earlier_texts = "|".join(
            other_text for other_id, other_text in docs if other_id < doc_id
        )
        for end in range(len(text) + 1):
            expected[text_idx, end] = max(
                size
                for size in range(end + 1)
                if text[end - size : end] in earlier_texts
            )
    text_indices, ends = np.array(list(expected)).T
    lengths = index.matching_statistics(
        symbols,
        offsets[text_indices],
        offsets[text_indices] + ends,
        doc_ids[text_indices],
    )
    assert lengths.tolist() == list(expected.values())

    matches = index.long_matches(symbols, offsets, doc_ids, threshold).tolist()
    window_ends = [
        (text_idx, pos)
        for text_idx, start, end in matches
        for pos in range(start + threshold, end + 1)
    ]
    assert sorted(window_ends) == [
        key for key, size in expected.items() if size >= threshold
    ]


@pytest.mark.parametrize(
    "window, limits",
    [
        (50, {}),
        (50, {"shard_words": 3000, "crowded": 3}),
        (4, {"crowded": 40}),
        (1, {}),
    ],
)
def test_passage_removal_matches_brute_force_regardless_of_limits(
    spark, window, limits
):
    rng = random.Random(window)
    base = random_prose(rng, 300).split()
    texts = [
        " ".join(base),
        "\n".join(base),
        "  " + " ".join(base[100:150]),
        " ".join(base[100:149]),
    ]
    texts += [
        " ".join(word if rng.random() > 0.01 else random_prose(rng, 2) for word in base)
        for _ in range(12)
    ]
    texts += [
        f"{random_prose(rng, 70)} {' '.join(base[pos : pos + 55])}\t{random_prose(rng, 5)}"
        for pos in (0, 7, 7, 200)
    ]
    texts += [
        "la " * 400,
        "la " * 60 + "di " * 30,
        "la di " * 90,
        f"{random_prose(rng, 60)} " * 3,
        random_prose(rng, 20_000),
    ]
    texts += [texts[-1][30_000:90_000]]
    rows = with_edge_case_rows(texts)
    result = remove_repeated_passages(
        documents(spark, rows), window, **limits
    ).collect()
    removed_positions = [
        [pos for span in row.removed for pos in range(*span)] for row in result
    ]
    assert [row.n_removed for row in result] == [*map(len, removed_positions)]
    actual = [
        (row.doc_id, row.n_words, removed, words(row.text))
        for row, removed in zip(result, removed_positions)
    ]
    assert sorted(actual, key=repr) == sorted(
        expected_retained_words(rows, window), key=repr
    )


def test_retained_text_preserves_whitespace(spark):
    rows = [(1, "a b c"), (2, " x\ty\n\na  b c z\n"), (3, None), (4, "a b  q ")]
    result = remove_repeated_passages(documents(spark, rows), window=3)
    assert dict(result.select("doc_id", "text").collect()) == {
        1: "a b c",
        2: " x\ty\n\nz\n",
        3: None,
        4: "a b  q ",
    }


def test_texts_are_shuffled_only_once(spark, medium_data, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = substring_dedup(spark, medium_data)
    result.collect()
    assert re.search(r"ReusedExchange \[doc_id#\d+L, text#", physical_plan(result))


def test_skewed_anchor_is_split_and_searched_with_one_shard_per_task(spark):
    rng = random.Random(29)
    shared_phrase = random_prose(rng, 30)
    texts = [
        f"{random_prose(rng, 40)} {shared_phrase} {random_prose(rng, 40)}"
        for _ in range(60)
    ]
    rows = [*enumerate(texts + [" ".join(text.split()[28:83]) for text in texts[:20]])]
    result = remove_repeated_passages(
        documents(spark, rows), shard_words=500, crowded=10
    )
    plan = physical_plan(result)
    assert (
        plan.count("FlatMapGroupsInArrow") > 1 and "hashpartitioning(shard" not in plan
    )
    assert_same_rows(
        result.select("doc_id", "n_removed"),
        [(doc_id, 55 * (doc_id >= 60)) for doc_id, _ in rows],
    )
