import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from edgeloom.llm.hamming import (
    allocate_thresholds,
    compute_bit_correlations,
    choose_num_parts,
    group_bits,
    hamming_join,
)
from edgeloom.llm.simhash import drop_near_duplicates, near_duplicate_groups
from edgeloom.runtime import skew
from tests.comparison import assert_same_rows
from tests.graphs import table
from tests.llm.corpora import (
    documents,
    lower_ascii,
    random_prose,
    rank,
    with_edge_case_rows,
    words,
)


def fingerprint(text):
    doc_words = words(lower_ascii(text))
    shingles = [
        doc_words[start : start + 3]
        for start in range(max(len(doc_words) - 2, min(len(doc_words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_sorted_int64(values):
    return sorted(value - (value >> 63 << 64) for value in values)


@pytest.mark.parametrize(
    "max_distance, parts", [(3, None), (3, 2), (3, 7), (0, None), (6, 4)]
)
def test_hamming_join_returns_exactly_the_pairs_within_max_distance(
    spark, monkeypatch, max_distance, parts
):
    monkeypatch.setattr(skew, "PAIRS_PER_TILE", 400)
    rng = random.Random(11)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    values = {
        c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
        for c in centres
        for _ in range(60)
    }
    values = to_sorted_int64(values | {rng.getrandbits(12) << 20 for _ in range(200)})
    expected = [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    assert_same_rows(
        hamming_join(
            table(spark, values, "fingerprint long").coalesce(2), max_distance, parts
        ),
        expected,
    )


def test_allocate_thresholds_minimizes_cost_without_missing_pairs():
    costs = np.random.default_rng(12).integers(0, 50, (3, 5, 200)).cumsum(axis=1)
    costs -= costs[:, :1]
    thresholds = allocate_thresholds(costs)
    assert (thresholds.sum(0) == 3 - 3 + 1).all() and thresholds.min() == -1
    splits = [split for split in product(range(5), repeat=3) if sum(split) == 4]
    for part_costs, chosen in zip(costs.transpose(2, 0, 1), thresholds.T):
        assert part_costs[range(3), chosen + 1].sum() == min(
            part_costs[range(3), split].sum() for split in splits
        )


def test_correlated_bits_are_grouped_together(spark):
    rng = random.Random(13)
    correlated_bits = range(3, 64, 4)
    mask = sum(1 << bit for bit in correlated_bits)
    values = to_sorted_int64(
        rng.getrandbits(64) & ~mask | rng.choice([0, mask]) for _ in range(500)
    )
    groups = group_bits(
        compute_bit_correlations(table(spark, values, "fingerprint long"), 500), 4
    )
    assert sorted(groups[0]) == list(correlated_bits) and sorted(
        sum(groups, [])
    ) == list(range(64))


def test_num_parts_decreases_with_corpus_size():
    assert [
        choose_num_parts(count, 3) for count in (10**5, 10**7, 10**8, 10**11)
    ] == [4, 3, 2, 2]


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(spark):
    rng = random.Random(14)
    texts = [random_prose(rng, size) for size in (80, 80, 80, 2, 3, 4, 20_000)]
    for _ in range(3):
        mutated_words = random_prose(rng, 600).split()
        for _ in range(25):
            mutated_words[rng.randrange(600)] = random_prose(rng, 1)
            texts.append(" ".join(mutated_words))
    rows = with_edge_case_rows([*texts, texts[0].replace(" ", "\n").replace("a", "A")])
    fingerprints = {text: fingerprint(text) for _, text in rows}
    groups = {value: {value} for value in fingerprints.values()}
    for a, b in combinations(list(groups), 2):
        if (a ^ b).bit_count() <= 3:
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    assert any(
        (a ^ b).bit_count() > 3
        for group in groups.values()
        for a, b in combinations(group, 2)
    )

    def get_canonical_row(text):
        return min(
            (row for row in rows if fingerprints[row[1]] in groups[fingerprints[text]]),
            key=lambda row: rank(row[0]),
        )

    expected = [
        (doc_id, f"{fingerprints[text]:016x}", get_canonical_row(text)[0])
        for doc_id, text in rows
    ]
    assert_same_rows(near_duplicate_groups(documents(spark, rows)), expected)
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)),
        {get_canonical_row(text) for _, text in rows},
    )
