import math
import random
from collections import defaultdict
from itertools import accumulate, chain, combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgeloom.llm.bins import pack_best_fit, consolidate_bins
from edgeloom.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpora import (
    documents,
    reference_token_ids,
    random_prose,
    with_edge_case_rows,
)


def test_best_fit_selects_tightest_bin():
    assert pack_best_fit([1, 8, 5, 4], 10) == [[8], [5, 4, 1]]


def test_consolidation_uses_fewer_bins_than_best_fit():
    sizes = [40, 40, 30, 30, 30, 30] * 30
    assert len(pack_best_fit(sizes, 100)) == 70
    assert len(consolidate_bins(pack_best_fit(sizes, 100), 100)) == 60


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_consolidation_preserves_items_and_reaches_local_optimum(sizes):
    initial_bins = pack_best_fit(sizes, 30)
    bins = consolidate_bins(initial_bins, 30)
    assert sorted(chain(*bins)) == sorted(sizes)
    assert all(0 < sum(contents) <= 30 for contents in bins) and len(bins) <= len(
        initial_bins
    )
    if len(bins) > math.ceil(sum(sizes) / 30):
        for target_bin, source_bin in permutations(bins, 2):
            for n_from_source, n_from_target in ((1, 0), (1, 1), (2, 1), (1, 2)):
                deltas = {
                    sum(a) - sum(b)
                    for a in combinations(source_bin, n_from_source)
                    for b in combinations(target_bin, n_from_target)
                }
                assert not any(
                    delta > 0 and sum(source_bin) < sum(target_bin) + delta <= 30
                    for delta in deltas
                )


@pytest.mark.parametrize("capacity, group_size", [(1024, 50_000), (64, 40)])
def test_pieces_reconstruct_documents_and_pack_sequences_densely(
    spark, capacity, group_size
):
    rng = random.Random(5)
    texts = [random_prose(rng, rng.randint(1, 400)) for _ in range(150)]
    rows = with_edge_case_rows(
        [*texts, random_prose(rng, 20_000), " a" * (capacity - 1), " a" * capacity]
    )
    packed_df = pack_documents(documents(spark, rows), capacity, group_size=group_size)
    pieces = packed_df.collect()

    expected = []
    for (doc_id, _), ids in zip(rows, reference_token_ids([text for _, text in rows])):
        ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        expected += [
            (doc_id, n, a, b - a, ids[a:b])
            for n, (a, b) in enumerate(zip([0, *ends], ends))
        ]
    actual = [
        (*piece[:4], np.frombuffer(piece.ids, "<u4").tolist()) for piece in pieces
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, total = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and total <= capacity
    assert len(sequences) <= 1.03 * math.ceil(
        sum(piece.length for piece in pieces) / capacity
    )
    assembled = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert assembled == {
        sequence_id: b"".join(piece.ids for piece in sequence_pieces)
        for sequence_id, sequence_pieces in sequences.items()
    }


def test_packing_merges_underfull_bins_across_groups_and_is_partition_independent(
    spark,
):
    def collect_sequences(df):
        sequences_df = assemble_sequences(pack_documents(df, 100, group_size=40))
        return sorted(row.doc_ids for row in sequences_df.collect())

    sizes = random.Random(31).choices(range(5, 45), k=600)
    docs_df = documents(
        spark, [(doc_id, " a" * (size - 1)) for doc_id, size in enumerate(sizes)]
    )
    sequences = collect_sequences(docs_df)
    assert len(sequences) <= math.ceil(sum(sizes) / 100) + 1
    assert (
        collect_sequences(docs_df.repartition(7)) == sequences
        and collect_sequences(docs_df.limit(0)) == []
    )
