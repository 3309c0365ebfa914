"""Bounded edit distance, computed by a banded bit-parallel algorithm implemented as a Spark expression.

Based on Myers, "A fast bit-vector algorithm for approximate string matching based on dynamic
programming", 1999, in the diagonal form of Hyyrö, "A bit-vector algorithm for computing Levenshtein
and Damerau edit distances", 2003.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from edgeloom.llm.expressions import index_range, let, record

# The band of 2 * max_edits + 1 diagonals plus a carry bit must fit in a signed 64-bit integer.
MAX_EDITS = 30


def bounded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the edit distance between two strings in code points, capped at ``max_edits + 1``."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"The number of edits must be between 0 and {MAX_EDITS}")

    def strip_prefix(prefix_len: Column) -> Column:
        return F.array(F.substr(left, prefix_len + 1), F.substr(right, prefix_len + 1))

    def strip_suffix(texts: Column) -> Column:
        suffix_len = common_affix_length(texts[0], texts[1], F.right)
        return let(
            suffix_len,
            lambda n: F.transform(
                texts, lambda text: _split_characters(F.left(text, F.length(text) - n))
            ),
        )

    # The common prefix and suffix never affect the distance, and often make up most of both strings.
    trimmed = let(
        let(common_affix_length(left, right, F.left), strip_prefix), strip_suffix
    )
    return let(trimmed, lambda pair: _banded_edit_distance(pair[0], pair[1], max_edits))


def parities(text: Column) -> Column:
    """Return two parity signatures: each character flips a bit in the first, and each bigram a bit in the second."""

    def xor_bits(hashes: Column) -> Column:
        one = F.lit(1).cast("long")
        return F.aggregate(
            hashes,
            one - 1,
            lambda acc, bit: acc.bitwiseXOR(F.call_function("shiftleft", one, bit)),
        )

    def build_signatures(unigrams: Column) -> Column:
        padding = F.array(F.lit(0))
        bigrams = F.zip_with(
            F.concat(padding, unigrams),
            F.concat(unigrams, padding),
            lambda a, b: F.hash(a, b),
        )
        return record(singles=xor_bits(unigrams), doubles=xor_bits(bigrams))

    return let(
        F.transform(_split_characters(text), lambda character: F.ascii(character)),
        build_signatures,
    )


def passes_parity_filter(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether two strings could be within ``max_edits`` of each other, given their :func:`parities`.

    One edit flips at most two bits of the unigram signature and four bits of the bigram signature.
    """
    unigram_diff, bigram_diff = (
        F.bit_count(left[name].bitwiseXOR(right[name]))
        for name in ("singles", "doubles")
    )
    return (unigram_diff <= 2 * max_edits) & (bigram_diff <= 4 * max_edits)


def common_affix_length(
    left: Column, right: Column, affix_fn: Callable[[Column, Column], Column]
) -> Column:
    """Find the length of the common prefix (``affix_fn`` is ``F.left``) or suffix (``F.right``) by binary search."""

    def binary_search(max_len: Column) -> Column:
        def extend(matched_len: Column, power: Column) -> Column:
            candidate = matched_len + F.call_function("shiftleft", F.lit(1), power)
            return F.when(
                (candidate <= max_len)
                & (affix_fn(left, candidate) == affix_fn(right, candidate)),
                candidate,
            ).otherwise(matched_len)

        return F.aggregate(
            F.sequence(F.length(F.bin(max_len)) - 1, F.lit(0)), F.lit(0), extend
        )

    return let(F.least(F.length(left), F.length(right)), binary_search)


def _split_characters(text: Column) -> Column:
    return F.array_remove(F.split(text, ""), "")


def _banded_edit_distance(
    row_chars: Column, col_chars: Column, max_edits: int
) -> Column:
    """Evaluate the diagonal band of the dynamic programming matrix for two character arrays, one column per step.

    Bit k represents diagonal k - max_edits. ``up`` and ``down`` are the positive and negative vertical
    delta vectors. ``score`` tracks the diagonal that ends in the final cell. Values never decrease along
    a diagonal, so the remaining steps are no-ops once it exceeds ``max_edits``.
    """
    band_mask = (1 << 2 * max_edits + 1) - 1
    upper_mask = (1 << max_edits) - 1
    length_diff = F.size(row_chars) - F.size(col_chars)

    def make_state(up: Column, down: Column, score: Column) -> Column:
        return record(up=up.cast("long"), down=down.cast("long"), score=score)

    def bitwise_nor(a: Column, b: Column) -> Column:
        return F.bitwise_not(a.bitwiseOR(b)).bitwiseAND(band_mask)

    def step(state: Column, col_index: Column) -> Column:
        up, down = state["up"], state["down"]

        def compute_diagonal_zero(match_mask: Column) -> Column:
            return (
                (match_mask.bitwiseAND(up) + up)
                .bitwiseXOR(up)
                .bitwiseOR(match_mask)
                .bitwiseOR(down)
                .bitwiseAND(band_mask)
            )

        def compute_next_state(diagonal_zero: Column) -> Column:
            horizontal_up = down.bitwiseOR(bitwise_nor(diagonal_zero, up))
            shifted = F.shiftright(diagonal_zero, 1)
            score = (
                state["score"] + 1 - F.getbit(diagonal_zero, length_diff + max_edits)
            )
            return make_state(
                diagonal_zero.bitwiseAND(up).bitwiseOR(
                    bitwise_nor(shifted, horizontal_up)
                ),
                shifted.bitwiseAND(horizontal_up),
                score,
            )

        match_mask = sum(
            F.when(
                F.get(row_chars, col_index + (bit - max_edits)) == col_chars[col_index],
                1 << bit,
            )
            .otherwise(0)
            .cast("long")
            for bit in range(2 * max_edits + 1)
        )
        return F.when(state["score"] > max_edits, state).otherwise(
            let(let(match_mask, compute_diagonal_zero), compute_next_state)
        )

    final_state = F.aggregate(
        index_range(F.size(col_chars)),
        make_state(
            F.lit(band_mask - upper_mask), F.lit(upper_mask), F.abs(length_diff)
        ),
        step,
    )
    return F.least(final_state["score"], F.lit(max_edits + 1))
