"""A frequent-pattern tree (FP-tree) over a bounded set of documents, searched by branch and bound.

Each document is a path of its terms in descending frequency, so documents with the same common terms
share a prefix. Based on Han, Pei and Yin, "Mining frequent patterns without candidate generation", 2000.
Non-branching paths are compressed into one edge. Each node stores the maximum count of each term and the minimum
length factor in its subtree, which together give an upper bound on the score of any document in that subtree.
"""

import numpy as np
import pyarrow.compute as pc

from edgeloom.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    expand_ranges,
    slice_by_size,
)
from edgeloom.llm.term_vectors import SparseVectors

# Number of nodes each query pops from its stack per step, and number of term counts looked up per batch.
NODES_PER_STEP = 8
LOOKUP_BATCH_SIZE = 1 << 16


def bm25_saturation(counts: np.ndarray, length_factors: np.ndarray) -> np.ndarray:
    """Return BM25 term frequency saturation in millionths. It increases with count and decreases with length factor."""
    counts = counts.astype(np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 12 * length_factors)


class DocumentTree:
    """An FP-tree over ``documents``, whose ``width`` terms are numbered in descending order of frequency.

    Node i is the leaf for document i. Internal nodes follow in post-order, so the last node is the root.
    ``nodes`` is the node count, and ``visits`` is the number of upper bounds computed by all searches so far.
    """

    def __init__(
        self, documents: SparseVectors, length_factors: np.ndarray, width: int
    ):
        self._leaves, self.visits = len(documents), 0
        child_lists = _build_child_lists(documents)
        self._children = np.concatenate(child_lists)
        self._family_bounds = lengths_to_offsets(
            np.array([0] * self._leaves + [*map(len, child_lists)])
        )

        self.nodes = self._leaves + len(child_lists)
        self._highest = np.zeros(
            (self.nodes, width), np.min_scalar_type(documents.values.max(initial=0))
        )
        self._highest[documents.rows, documents.terms] = documents.values
        min_factors = length_factors.tolist()
        min_doc_ids = list(range(self._leaves))
        for node, children in enumerate(child_lists, self._leaves):
            self._highest[children].max(axis=0, out=self._highest[node])
            for minima in (min_factors, min_doc_ids):
                minima.append(min(minima[child] for child in children))
        self._least_factors = np.array(min_factors)
        self._first_documents = np.array(min_doc_ids)

    def search(
        self, queries: SparseVectors, min_scores: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, document ids and scores for each query's top ``count`` documents that reach its minimum score.

        ``min_scores`` must be positive. The values of ``queries`` are term weights. Ties go to the earlier document.
        Each query runs a depth-first search on its own stack, visiting the child with the highest upper bound first.
        All queries advance in lockstep, so each step takes only a few vectorized operations.
        """
        top_k = _Best(min_scores, count)
        # Stack columns are query id, node and upper bound. Each query's rows are contiguous, with the top of its stack last.
        query_ids = np.arange(len(queries))
        roots = np.full(len(queries), self.nodes - 1)
        stacks = np.column_stack(
            [query_ids, roots, self._bounds(queries, query_ids, roots)]
        )
        while len(stacks := self._promising(stacks, top_k)):
            is_top = np.ones(len(stacks), bool)
            is_top[:-NODES_PER_STEP] = (
                stacks[:-NODES_PER_STEP, 0] != stacks[NODES_PER_STEP:, 0]
            )
            query_ids, nodes, _ = stacks[is_top].T
            parents, child_indices = expand_ranges(
                self._family_bounds[nodes], self._family_bounds[nodes + 1]
            )
            query_ids = query_ids[parents]
            nodes = self._children[child_indices]
            candidates = self._promising(
                np.column_stack(
                    [query_ids, nodes, self._bounds(queries, query_ids, nodes)]
                ),
                top_k,
            )

            # The upper bound of a leaf is the exact score of its document.
            top_k.offer(*candidates[candidates[:, 1] < self._leaves].T)
            internal = candidates[candidates[:, 1] >= self._leaves]
            stacks = np.concatenate(
                [stacks[~is_top], internal[np.argsort(internal[:, 2])]]
            )
            stacks = stacks[np.argsort(stacks[:, 0], kind="stable")]
        query_ids, ranks = np.nonzero(top_k.documents >= 0)
        return (
            query_ids,
            top_k.documents[query_ids, ranks],
            top_k.scores[query_ids, ranks],
        )

    def _promising(self, candidates: np.ndarray, top_k: "_Best") -> np.ndarray:
        query_ids, nodes, upper_bounds = candidates.T
        return candidates[
            top_k.is_beaten_by(query_ids, self._first_documents[nodes], upper_bounds)
        ]

    def _bounds(
        self, queries: SparseVectors, query_ids: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Compute, for each (query, node) pair, an upper bound on the score of any document in the node's subtree."""
        self.visits += len(nodes)
        starts = queries.bounds[query_ids]
        ends = queries.bounds[query_ids + 1]
        upper_bounds = np.zeros(len(nodes), np.int64)
        for batch in slice_by_size(ends - starts, LOOKUP_BATCH_SIZE):
            pairs, entries = expand_ranges(starts[batch], ends[batch])
            counts = self._highest.take(
                (nodes[batch] * self._highest.shape[1])[pairs] + queries.terms[entries]
            )
            nonzero = np.flatnonzero(counts)
            saturations = bm25_saturation(
                counts[nonzero], self._least_factors[nodes[batch]][pairs[nonzero]]
            )
            np.add.at(
                upper_bounds[batch],
                pairs[nonzero],
                queries.values[entries[nonzero]] * saturations,
            )
        return upper_bounds


class _Best:
    """The running top-k documents per query, best first. Empty slots have document -1 and a score below the minimum."""

    def __init__(self, min_scores: np.ndarray, count: int):
        self.scores = np.repeat(min_scores[:, None] - 1, count, axis=1)
        self.documents = np.full(self.scores.shape, -1)

    def is_beaten_by(
        self, query_ids: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        kth_scores = self.scores[query_ids, -1]
        return (scores > kth_scores) | (scores == kth_scores) & (
            doc_ids < self.documents[query_ids, -1]
        )

    def offer(
        self, query_ids: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        updated_queries = np.unique(query_ids)
        count = self.scores.shape[1]
        query_ids = np.append(query_ids, np.repeat(updated_queries, count))
        doc_ids = np.append(doc_ids, self.documents[updated_queries])
        scores = np.append(scores, self.scores[updated_queries])
        order = np.lexsort((doc_ids, -scores, query_ids))
        top_indices = order[
            np.searchsorted(query_ids[order], updated_queries)[:, None]
            + np.arange(count)
        ]
        self.documents[updated_queries], self.scores[updated_queries] = (
            doc_ids[top_indices],
            scores[top_indices],
        )


def _build_child_lists(documents: SparseVectors) -> list[list[int]]:
    """Return the children of each internal node. Nodes are created where adjacent paths diverge in sorted order."""
    order = (
        pc.sort_indices(
            to_binary_array(documents.terms.astype(">u4"), documents.bounds)
        )
        .to_numpy()
        .astype(np.int64)
    )
    child_lists, stack = [], []
    # The last path has no successor, so a sentinel prefix length of -1 pops all remaining nodes.
    for node, prefix_length in zip(
        order.tolist(),
        [*_common_prefix_lengths(documents, order[:-1], order[1:]).tolist(), -1],
    ):
        while stack and stack[-1][0] > prefix_length:
            child_lists.append([*stack.pop()[1], node])
            node = len(documents) + len(child_lists) - 1
        if not stack or stack[-1][0] < prefix_length:
            stack.append((prefix_length, []))
        stack[-1][1].append(node)
    return child_lists or [[0]]


def _common_prefix_lengths(
    documents: SparseVectors, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the length, in terms, of the longest common prefix of each pair of documents."""
    sizes = np.diff(documents.bounds)
    prefix_lengths = np.minimum(sizes[left], sizes[right])
    pairs, depths = expand_ranges(np.zeros_like(prefix_lengths), prefix_lengths)
    left_terms, right_terms = (
        documents.terms[documents.bounds[side][pairs] + depths]
        for side in (left, right)
    )
    np.minimum.at(
        prefix_lengths,
        pairs[left_terms != right_terms],
        depths[left_terms != right_terms],
    )
    return prefix_lengths
