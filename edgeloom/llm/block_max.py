"""Exact nearest-neighbour search by cosine similarity, using a block-max inverted index.

Examples are partitioned into blocks, and each term stores its maximum weight per block. These maxima give an
upper bound on the score of any example in a block, so a query scores blocks in descending order of bound and
stops at the first one that cannot change its result. Based on Ding and Suel, "Faster top-k document retrieval
using block-max indexes", 2011.
"""

import numpy as np

from edgeloom.llm.batches import expand_ranges, slice_by_size
from edgeloom.llm.term_vectors import SparseVectors

BLOCK_EXAMPLES = 64
# Queries are batched so that each batch needs roughly this many bounds, postings or scores.
CELLS_AT_ONCE = 1 << 21


class BlockMaxIndex:
    """An index over ``examples``, which must be unit vectors with positive values or empty (never matched).

    ``opened`` is the total number of blocks scored so far, out of a possible ``blocks`` per query.
    """

    def __init__(self, examples: SparseVectors):
        order = _sort_by_top_term(examples)
        self.blocks = max(1, -(-len(order) // BLOCK_EXAMPLES))
        self.opened = 0
        self._examples = np.resize(order, (self.blocks, BLOCK_EXAMPLES))

        ordered = examples.take(order)
        keys = ordered.terms * self.blocks + ordered.rows // BLOCK_EXAMPLES
        postings = np.argsort(keys, kind="stable")
        self._slots = (ordered.rows % BLOCK_EXAMPLES).astype(np.int16)[postings]
        self._weights = ordered.values[postings]
        # There is one posting list per (term, block) pair.
        self._keys, starts = np.unique(keys[postings], return_index=True)
        self._list_bounds, self._maxima = np.append(
            starts, len(postings)
        ), np.maximum.reduceat(self._weights, starts)

    def nearest(
        self, queries: SparseVectors, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cosine similarities of the ``count`` nearest examples for each query.

        Ties go to the lower row index. If fewer than ``count`` examples share a term with a query, its result
        is padded with row -1 and similarity 0.
        """
        rows = np.full((len(queries), count), -1)
        cosines = np.zeros((len(queries), count))
        sizes = np.diff(queries.bounds)
        nonempty = np.flatnonzero(sizes)
        for batch in slice_by_size(
            sizes[nonempty] * max(self.blocks, BLOCK_EXAMPLES), CELLS_AT_ONCE
        ):
            rows[nonempty[batch]], cosines[nonempty[batch]] = self._nearest(
                queries.take(nonempty[batch]), count
            )
        return rows, cosines

    def _nearest(
        self, queries: SparseVectors, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.full((len(queries), count), -1)
        cosines = np.zeros((len(queries), count))
        upper_bounds = self._bounds(queries)
        active = np.arange(len(queries))
        for blocks in np.argsort(-upper_bounds, axis=1).T:
            bound = upper_bounds[active, blocks[active]]
            if not len(active := active[(bound > 0) & (bound >= cosines[active, -1])]):
                break
            candidates = np.hstack([rows[active], self._examples[blocks[active]]])
            scores = np.hstack(
                [cosines[active], self._scores(queries.take(active), blocks[active])]
            )
            top_k = np.lexsort((candidates, -scores))[:, :count]
            rows[active], cosines[active] = np.take_along_axis(
                candidates, top_k, 1
            ), np.take_along_axis(scores, top_k, 1)
        return rows, cosines

    def _bounds(self, queries: SparseVectors) -> np.ndarray:
        """Return the score upper bound for each query and block.

        Bounds and scores sum their terms in the same order, so rounding cannot push a bound below a score.
        """
        entries, list_ids = expand_ranges(
            *np.searchsorted(self._keys, (queries.terms + [[0], [1]]) * self.blocks)
        )
        flat_indices = (
            queries.rows[entries] * self.blocks + self._keys[list_ids] % self.blocks
        )
        products = queries.values[entries] * self._maxima[list_ids]
        return np.bincount(flat_indices, products, len(queries) * self.blocks).reshape(
            -1, self.blocks
        )

    def _scores(self, queries: SparseVectors, blocks: np.ndarray) -> np.ndarray:
        """Return each query's cosine similarity to every example in its assigned block."""
        self.opened += len(queries)
        keys = queries.terms * self.blocks + blocks[queries.rows]
        entries, postings = expand_ranges(
            *self._list_bounds[np.searchsorted(self._keys, keys + [[0], [1]])]
        )
        flat_indices = queries.rows[entries] * BLOCK_EXAMPLES + self._slots[postings]
        products = queries.values[entries] * self._weights[postings]
        return np.bincount(
            flat_indices, products, len(queries) * BLOCK_EXAMPLES
        ).reshape(-1, BLOCK_EXAMPLES)


def _sort_by_top_term(examples: SparseVectors) -> np.ndarray:
    """Return the non-empty row indices sorted by top-weighted term and its weight, to keep block maxima tight."""
    rows = np.flatnonzero(np.diff(examples.bounds))
    top_entries = np.lexsort((-examples.values, examples.rows))[examples.bounds[rows]]
    return rows[
        np.lexsort((-examples.values[top_entries], examples.terms[top_entries]))
    ]
