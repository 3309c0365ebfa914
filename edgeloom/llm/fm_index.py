"""A compressed FM-index over the texts of one shard. Each search step is vectorized across thousands of patterns.

Based on Ferragina and Manzini, "Opportunistic data structures with applications", 2000. The wavelet
trees are stored level by level, as in Claude, Navarro and Ordóñez, "The wavelet matrix", 2015.
"""

import numpy as np

from edgeloom.llm.batches import lengths_to_offsets

LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._ones_before_word = lengths_to_offsets(
            np.bitwise_count(self._words)
        ).astype(np.int32)
        self.zeros = len(bits) - int(self._ones_before_word[-1])

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        ones_in_word = np.bitwise_count(
            self._words.take(word_indices) & LOW_BIT_MASKS.take(positions & 63)
        )
        return self._ones_before_word.take(word_indices) + ones_in_word


class CompressedWaveletTree:
    """A wavelet tree over integers below ``limit``, storing each in at most one bit more than its information content.

    The tree is shaped by a Shannon code, so frequent values occupy fewer levels and their rank queries
    take fewer steps. ``bits`` is the total length of all levels.
    """

    def __init__(self, values: np.ndarray, limit: int):
        counts = np.maximum(np.bincount(values, minlength=limit), 1)
        self._depths = np.ceil(np.log2(counts.sum() / counts)).astype(np.int8)
        self._codes = _build_prefix_codes(self._depths)
        self._levels, self.bits = [], 0
        for depth in range(self._depths.max()):
            values = values.compress(self._depths.take(values) > depth)
            bits = (self._codes >> depth & 1).astype(bool).take(values)
            self._levels.append(BitVector(bits))
            self.bits += len(bits)
            values = _stable_partition_by_bit(values, bits)
        self._leaves = self._descend(
            np.arange(limit), np.zeros(limit, np.int64)
        ).astype(np.int32)

    def rank(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count occurrences of each value before its position, or before each position in its column if 2-D."""
        return self._descend(values, positions) - self._leaves[values]

    def _descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        # Sort by depth so that the values that have not reached a leaf form one contiguous, shrinking slice.
        order = np.argsort(self._depths[values], kind="stable")
        active_starts = np.searchsorted(
            self._depths[values[order]], np.arange(len(self._levels)), side="right"
        )
        codes = self._codes[values[order]]
        sorted_positions = positions.take(order, axis=-1)
        for depth, (level, start) in enumerate(zip(self._levels, active_starts)):
            active = sorted_positions[..., start:]
            ones = level.ones_before(active)
            active[...] = np.where(
                codes[start:] >> depth & 1, level.zeros + ones, active - ones
            )
        leaf_positions = np.empty_like(sorted_positions)
        leaf_positions[..., order] = sorted_positions
        return leaf_positions


class OrderedWaveletTree:
    """A wavelet tree over integers below ``limit``, with one bit vector per bit position to support range queries."""

    def __init__(self, values: np.ndarray, limit: int):
        self._levels = []
        for shift in reversed(range(limit.bit_length())):
            bits = (values >> shift & 1).astype(bool)
            self._levels.append((1 << shift, BitVector(bits)))
            values = _stable_partition_by_bit(values, bits)

    def any_below(self, values: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Check whether each range, a column of start and exclusive end, contains an element smaller than its value."""
        has_smaller = np.zeros(len(values), bool)
        for bit, level in self._levels:
            ones = level.ones_before(ranges)
            zeros = ranges - ones
            goes_right = values & bit != 0
            has_smaller |= goes_right & (zeros[0] < zeros[1])
            ranges = np.where(goes_right, level.zeros + ones, zeros)
        return has_smaller


class FMIndex:
    """A substring index in which each text has an owner id and a pattern matches only texts with a smaller owner id.

    Texts are passed as concatenated ``symbols`` below ``alphabet``, delimited by ``offsets``.
    Neither the texts nor their suffix array are retained: one wavelet tree stores the Burrows-Wheeler
    transform at roughly the entropy of the symbols, and another stores the owner of each suffix.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        owners: np.ndarray,
        alphabet: int,
    ):
        sequence = np.insert(symbols.astype(np.int32), offsets[1:], alphabet)
        suffix_array = _build_suffix_array(sequence, separator=alphabet)
        self._first_rows = lengths_to_offsets(np.bincount(sequence, minlength=alphabet))
        self._transform = CompressedWaveletTree(
            sequence[suffix_array - 1], alphabet + 1
        )
        self._owners, owner_ranks = np.unique(owners, return_inverse=True)
        owner_ranks = np.repeat(owner_ranks.astype(np.int32), np.diff(offsets) + 1)
        self._row_owners = OrderedWaveletTree(
            owner_ranks[suffix_array], len(self._owners)
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        min_starts: np.ndarray,
        ends: np.ndarray,
        owners: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest suffix of each ``symbols[min_start:end]`` found in a text with a smaller owner id."""
        owner_ranks = np.searchsorted(self._owners, owners)
        starts = ends.copy()
        active = np.flatnonzero(starts > min_starts)
        row_ranges = np.tile([[0], [self._first_rows[-1]]], len(active))
        while len(active):
            symbol = symbols[starts[active] - 1]
            row_ranges = self._first_rows[symbol] + self._transform.rank(
                symbol, row_ranges
            )
            has_match = self._row_owners.any_below(owner_ranks[active], row_ranges)
            starts[active[has_match]] -= 1
            can_extend = has_match & (starts[active] > min_starts[active])
            active = active[can_extend]
            row_ranges = row_ranges.compress(can_extend, axis=1)
        return ends - starts

    def long_matches(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        owners: np.ndarray,
        min_length: int,
    ) -> np.ndarray:
        """Return (text index, start, end) rows that cover every match of at least ``min_length`` symbols.

        One backward search resolves many end positions. A long match confirms every window it contains, and a
        short match rules out every window that extends past its start and covers it. Only unresolved ends are searched next.
        """
        matches = [np.empty((0, 3), np.int64)]
        pending_ranges = np.array(
            [
                np.arange(len(owners)),
                offsets[:-1] + min_length,
                offsets[1:],
                offsets[1:],
            ]
        )
        while (
            pending_ranges := pending_ranges[:, pending_ranges[1] <= pending_ranges[2]]
        ).size:
            text_index, low, high, pivot = pending_ranges
            end = np.clip(pivot, low, high)
            start = end - self.matching_statistics(
                symbols, low - min_length, end, owners[text_index]
            )
            is_long = end - start >= min_length
            matches.append(
                np.column_stack(
                    [text_index, start - offsets[text_index], end - offsets[text_index]]
                )[is_long]
            )
            left_high = np.where(is_long, start + min_length, end) - 1
            right_low = np.where(is_long, end + 1, start + min_length)
            left_ranges = [
                text_index,
                low,
                left_high,
                np.where(is_long, left_high, start),
            ]
            pending_ranges = np.hstack(
                [
                    left_ranges,
                    [text_index, right_low, high, (right_low + high + 1) // 2],
                ]
            )
        return np.concatenate(matches)


def _stable_partition_by_bit(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Reorder values for the next level: those with a zero bit first, preserving relative order."""
    return np.concatenate([values.compress(~bits), values.compress(bits)])


def _build_prefix_codes(code_lengths: np.ndarray) -> np.ndarray:
    """Build a prefix code with the given lengths, read from the least significant bit.

    Codes that end at a level sort last in that level, so dropping them does not shift any other position.
    """
    codes = np.zeros(len(code_lengths), np.int32)
    nodes = np.zeros(1, np.int32)
    for depth in range(code_lengths.max()):
        leaves = np.flatnonzero(code_lengths == depth + 1)
        children = np.concatenate([nodes, nodes | 1 << depth])
        nodes, codes[leaves] = np.split(children, [len(children) - len(leaves)])
    return codes


def _build_suffix_array(sequence: np.ndarray, separator: int) -> np.ndarray:
    """Build a suffix array by prefix doubling. Separators get distinct ranks, so the longest text bounds the iterations."""
    is_separator = sequence == separator
    ranks = sequence + np.where(is_separator, np.cumsum(is_separator), 0)
    order, prefix_length = np.argsort(ranks), 1
    while True:
        keys = ranks * (ranks.max() + 1)
        keys[:-prefix_length] += ranks[prefix_length:]
        order = order[np.argsort(keys[order], kind="stable")]
        ranks[order] = lengths_to_offsets(np.diff(keys[order]) != 0)
        if ranks[order[-1]] == len(sequence) - 1:
            return order
        prefix_length *= 2
