"""Hamming-distance self-join of 64-bit fingerprints, using the general pigeonhole principle.

Split the bits into m parts and assign each a threshold of at least -1, such that the thresholds sum to d - m + 1.
Two fingerprints within distance d are then within the threshold in at least one part. Any such allocation
finds every pair, so each fingerprint uses its cheapest one: it skips parts where its value is common and
searches a larger radius where it is rare. Correlated bits are grouped into the same part, which concentrates
the skew in parts that can be skipped. Based on Qin et al., "GPH: similarity search in Hamming space", 2018.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.runtime.skew import balanced_join
from edgeloom.runtime.snapshots import materialize, scoped

FINGERPRINT_BITS = 64

# Approximate cost of shuffling one probe row, measured in candidate comparisons.
PROBE_COST = 16

# Maximum bits per histogram, which limits histograms to a few megabytes regardless of corpus size.
CHUNK_BITS = 16

PROBES_PER_BATCH = 1 << 20

BitPositions = Sequence[int]
# A chunk's bit positions, and a table indexed by [distance, value] counting fingerprints at that distance from the value.
Histogram = tuple[BitPositions, np.ndarray]


@scoped
def hamming_join(
    fingerprints: DataFrame, max_distance: int = 3, parts: int | None = None
) -> DataFrame:
    """Return all pairs of ``fingerprint`` values within ``max_distance`` bits, with ``src`` smaller than ``dst``.

    Fingerprints must be unique and non-null, and are read several times. By default, the number of ``parts``
    decreases as the input grows, to keep buckets small. The number of parts never changes the result.
    """
    if (
        not 0 <= max_distance < FINGERPRINT_BITS
        or not 1 <= (1 if parts is None else parts) <= FINGERPRINT_BITS
    ):
        raise ValueError(
            f"The distance must be below {FINGERPRINT_BITS} bits, and the parts between 1 and {FINGERPRINT_BITS}"
        )
    fingerprints = fingerprints.select("fingerprint")
    count = fingerprints.count()
    bit_groups = group_bits(
        compute_bit_correlations(fingerprints, count),
        parts or choose_num_parts(count, max_distance),
    )
    histograms = fingerprints.sparkSession.sparkContext.broadcast(
        _build_histograms(fingerprints, bit_groups, max_distance)
    )

    generate_probes = partial(
        _generate_probes, histograms=histograms, max_distance=max_distance
    )
    probes = materialize(
        fingerprints.mapInArrow(generate_probes, "dst long, part int, key long")
    ).frame
    index = fingerprints.select(
        F.col("fingerprint").alias("src"),
        _explode_masked_keys(bit_groups).alias("part", "key"),
    )
    is_match = (F.col("src") < F.col("dst")) & (
        F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_distance
    )
    return (
        balanced_join(index, probes, ["part", "key"])
        .where(is_match)
        .select("src", "dst")
        .distinct()
    )


def choose_num_parts(count: int, max_distance: int) -> int:
    """Return the number of parts that minimizes the cost for ``count`` uniformly distributed fingerprints."""

    def estimate_cost(parts: int) -> float:
        width = FINGERPRINT_BITS // parts
        num_probes = sum(
            _hamming_ball_size(width, (max_distance - part) // parts)
            for part in range(parts)
        )
        return num_probes * (PROBE_COST + count / 2**width)

    return min(range(1, max_distance + 2), key=estimate_cost)


def compute_bit_correlations(fingerprints: DataFrame, count: int) -> np.ndarray:
    """Compute the pairwise bit correlation matrix over all ``count`` fingerprints."""

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cooccurrences = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
        for batch in batches:
            bits = (
                batch[0].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS) & 1
            ).astype(float)
            cooccurrences += bits.T @ bits
        yield pa.record_batch(
            {
                "cell": np.arange(FINGERPRINT_BITS * FINGERPRINT_BITS),
                "together": cooccurrences.ravel(),
            }
        )

    cell_counts = (
        fingerprints.mapInArrow(count_cooccurrences, "cell long, together double")
        .groupBy("cell")
        .sum("together")
        .toArrow()
    )
    joint_probs = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
    joint_probs.flat[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy() / max(
        1, count
    )
    covariances = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    std_devs = np.sqrt(np.maximum(covariances.diagonal(), 1e-12))
    return covariances / np.outer(std_devs, std_devs)


def group_bits(correlations: np.ndarray, parts: int) -> list[BitPositions]:
    """Greedily group correlated bits into near-equal parts, seeding each with the most correlated unassigned bit."""
    abs_correlations = np.abs(correlations) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    bit_groups = []
    for part in range(parts):
        group = []
        while len(group) < (FINGERPRINT_BITS + part) // parts:
            group.append(
                unassigned.pop(
                    int(
                        abs_correlations[np.ix_(unassigned, group or unassigned)]
                        .sum(1)
                        .argmax()
                    )
                )
            )
        bit_groups.append(group)
    return bit_groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds by [part, fingerprint], given ``costs`` by [part, threshold + 1, fingerprint].

    A part with threshold t uses t + 1 of a total budget of distance + 1. Dynamic programming tracks
    the cheapest allocation of each budget across the parts processed so far.
    """
    parts, num_budgets, count = costs.shape
    min_costs, backpointers = costs[0], []
    for part_costs in costs[1:]:
        options = [
            min_costs[budget::-1] + part_costs[: budget + 1]
            for budget in range(num_budgets)
        ]
        backpointers.append(np.array([option.argmin(0) for option in options]))
        min_costs = np.array([option.min(0) for option in options])
    allocated = np.empty((parts, count), np.int64)
    remaining = np.full(count, num_budgets - 1)
    for part in range(parts - 1, 0, -1):
        allocated[part] = backpointers[part - 1][remaining, np.arange(count)]
        remaining -= allocated[part]
    allocated[0] = remaining
    return allocated - 1


def _build_histograms(
    fingerprints: DataFrame, bit_groups: list[BitPositions], max_distance: int
) -> list[list[Histogram]]:
    """Build a histogram over all fingerprints for each chunk of each part."""
    chunks_by_part = [
        [
            chunk.tolist()
            for chunk in np.array_split(bits, math.ceil(len(bits) / CHUNK_BITS))
        ]
        for bits in bit_groups
    ]
    chunks = [chunk for part in chunks_by_part for chunk in part]
    value_counts = (
        fingerprints.select(_explode_masked_keys(chunks).alias("chunk", "value"))
        .groupBy("chunk", "value")
        .count()
        .toArrow()
    )
    chunk_ids, values, counts = (column.to_numpy() for column in value_counts.columns)

    def build_histogram(bits: BitPositions) -> Histogram:
        in_chunk = chunk_ids == chunks.index(bits)
        distance_counts = np.zeros((max_distance + 1, 1 << len(bits)), np.float32)
        distance_counts[0, _extract_bits(values[in_chunk], bits)] = counts[in_chunk]
        for position in range(len(bits)):
            distance_counts[1:] += distance_counts[
                :-1, np.arange(1 << len(bits)) ^ 1 << position
            ]
        return bits, distance_counts

    return [[build_histogram(chunk) for chunk in part] for part in chunks_by_part]


def _generate_probes(
    batches: Iterator[pa.RecordBatch], histograms: Broadcast, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield every join key within the allocated threshold, for each fingerprint and part."""
    for batch in batches:
        values = batch[0].to_numpy()
        thresholds = allocate_thresholds(
            np.array(
                [
                    _estimate_costs(values, part, max_distance)
                    for part in histograms.value
                ]
            )
        )
        for part, chunk_histograms in enumerate(histograms.value):
            bits = [bit for chunk, _ in chunk_histograms for bit in chunk]
            for threshold in set(thresholds[part].tolist()) - {-1}:
                flip_masks = np.array(
                    [
                        _build_bit_mask(flipped)
                        for size in range(threshold + 1)
                        for flipped in combinations(bits, size)
                    ]
                )
                probe_values = values[thresholds[part] == threshold]
                for batch_values in np.array_split(
                    probe_values,
                    math.ceil(len(probe_values) * len(flip_masks) / PROBES_PER_BATCH),
                ):
                    keys = (
                        (batch_values & _build_bit_mask(bits))[:, None] ^ flip_masks
                    ).ravel()
                    part_ids = np.full(len(keys), part, np.int32)
                    yield pa.record_batch(
                        {
                            "dst": batch_values.repeat(len(flip_masks)),
                            "part": part_ids,
                            "key": keys,
                        }
                    )


def _estimate_costs(
    values: np.ndarray, chunk_histograms: list[Histogram], max_distance: int
) -> np.ndarray:
    """Estimate one part's probe and candidate cost by [threshold + 1, fingerprint], assuming independent chunks."""
    distance_counts, *other_chunks = (
        table[:, _extract_bits(values, bits)].astype(float)
        for bits, table in chunk_histograms
    )
    total = float(chunk_histograms[0][1][0].sum())
    for chunk_counts in other_chunks:
        convolved = [
            (distance_counts[: distance + 1] * chunk_counts[distance::-1]).sum(0)
            for distance in range(max_distance + 1)
        ]
        distance_counts = np.array(convolved) / total
    width = sum(len(bits) for bits, _ in chunk_histograms)
    probe_counts = np.array(
        [
            [float(_hamming_ball_size(width, threshold))]
            for threshold in range(max_distance + 1)
        ]
    )
    return np.vstack(
        [np.zeros(len(values)), distance_counts.cumsum(0) + PROBE_COST * probe_counts]
    )


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def _build_bit_mask(bits: BitPositions) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _explode_masked_keys(bit_groups: list[BitPositions]) -> Column:
    """Generate one row per bit group, with the group's index and the fingerprint masked to its bits."""
    return F.posexplode(
        F.array(
            *(
                F.col("fingerprint").bitwiseAND(_build_bit_mask(bits))
                for bits in bit_groups
            )
        )
    )


def _extract_bits(values: np.ndarray, bits: BitPositions) -> np.ndarray:
    """Extract the given bits from each value and pack them into the low-order positions."""
    return sum((values >> bit & 1) << position for position, bit in enumerate(bits))
