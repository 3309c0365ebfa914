import random
import string

import pytest
from pyspark.sql import functions as F

from edgeloom.llm import segments
from edgeloom.llm.edit_distance import (
    bounded_edit_distance,
    passes_parity_filter,
    parities,
)
from edgeloom.llm.edit_join import edit_join, later_variants
from edgeloom.llm.lines import drop_repeated_lines, remove_repeated_lines
from tests.comparison import assert_same_rows
from tests.graphs import table
from tests.llm.corpora import documents, random_prose, rank, with_edge_case_rows, words


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(rng, text, n_edits, alphabet="abé🙂 "):
    """Return the text after `n_edits` random insertions, deletions or substitutions."""
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5, 30])
def test_bounded_edit_distance_matches_capped_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    texts = [
        "".join(rng.choices("abé🙂 ", k=rng.randint(0, 90) // rng.randint(1, 9)))
        for _ in range(1500)
    ]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randint(0, 2 * max_edits + 2)))
        for text in texts
    ]
    pairs_df = table(spark, pairs + list(zip(texts, texts[1:])), "a string, b string")
    expected_distance = F.least(F.levenshtein("a", "b"), F.lit(max_edits + 1))
    assert (
        pairs_df.where(
            ~bounded_edit_distance(F.col("a"), F.col("b"), max_edits).eqNullSafe(
                expected_distance
            )
        ).collect()
        == []
    )
    is_candidate = passes_parity_filter(
        parities(F.col("a")), parities(F.col("b")), max_edits
    )
    assert (
        pairs_df.where((expected_distance <= max_edits) & ~is_candidate).collect() == []
    )


@pytest.mark.parametrize(
    "max_edits, crowded, row_cost", [(1, 32, 1), (2, 2, 1), (3, 10**6, 200)]
)
def test_edit_join_returns_exactly_the_pairs_within_max_edits(
    spark, monkeypatch, max_edits, crowded, row_cost
):
    monkeypatch.setattr(segments, "ROW_COST", row_cost)
    monkeypatch.setattr("edgeloom.runtime.skew.PAIRS_PER_TILE", 100)
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("abcdé ", k=size))
        for size in (0, 2, 5, 8, 16, 24, 30, 32, 36, 40, 48)
    ] + ["ab" * 12]
    lines = sorted(
        {
            apply_random_edits(rng, base, rng.randint(0, max_edits))
            for base in base_lines
            for _ in range(12)
        }
    )
    codes = [
        apply_random_edits(rng, code, rng.randint(0, 2))
        for code in random_prose(rng, 60).split() * 3
    ]
    lines += sorted(
        {
            f"a made-up opening that all these share, {code} and a common end"
            for code in codes
        }
    )
    rng.shuffle(lines)
    lines_df = table(
        spark, [*enumerate(lines), (-1, None)], "id long, line string"
    ).coalesce(2)
    all_pairs_df = lines_df.join(
        lines_df.toDF("other_id", "other"), F.expr("id < other_id")
    )
    expected_df = all_pairs_df.selectExpr(
        "id", "other_id", "levenshtein(line, other) AS d"
    ).where(F.col("d") <= max_edits)
    assert_same_rows(edit_join(lines_df, max_edits, crowded), expected_df.collect())
    assert_same_rows(
        later_variants(lines_df, max_edits, crowded),
        expected_df.select("other_id").distinct().collect(),
    )


@pytest.fixture
def met(monkeypatch):
    """Record the number of candidate pairs generated by each edit join in the test."""

    def counting_join(probes, index, keys):
        key_counts_df = (
            probes.groupBy(keys)
            .count()
            .join(index.groupBy(keys).agg(F.count("*").alias("entries")), keys)
        )
        candidate_counts.append(
            key_counts_df.selectExpr("sum(count * entries)").first()[0]
        )
        return probes.join(index, keys)

    candidate_counts = []
    monkeypatch.setattr("edgeloom.llm.edit_join.balanced_join", counting_join)
    return candidate_counts


def test_candidate_count_scales_linearly_with_variants_of_a_long_line(spark, met):
    rng = random.Random(30)
    line = random_prose(rng, 43)
    variants = [
        *enumerate(
            dict.fromkeys(
                apply_random_edits(rng, line, 4, string.ascii_uppercase)
                for _ in range(16_000)
            )
        )
    ]
    lines_df = table(spark, variants, "id long, line string")
    duplicate_ids = [
        {row.id for row in later_variants(lines_df.where(F.col("id") < size)).collect()}
        for size in (4000, 16_000)
    ]
    assert met[1] <= 5 * met[0] and met[1] < 100 * 16_000, met

    subset_df = lines_df.where("id < 1200").repartition(8)
    expected_df = subset_df.join(
        subset_df.toDF("earlier", "other"),
        F.expr("earlier < id AND levenshtein(line, other, 2) >= 0"),
    )
    assert {line_id for line_id in duplicate_ids[0] if line_id < 1200} == {
        row.id for row in expected_df.collect()
    }
    assert duplicate_ids[0] == {
        line_id for line_id in duplicate_ids[1] if line_id < 4000
    }


@pytest.mark.parametrize("digits", [4, 12], ids=["many_variants_each", "hardly_any"])
def test_templated_lines_avoid_all_pairs_comparison(spark, met, digits):
    numbers = random.Random(8).sample(range(10 ** (digits - 1), 10**digits), 6000)
    lines = [
        f"This made-up footer says that the page was served as number {number}."
        for number in numbers
    ]
    n_duplicates = later_variants(
        table(spark, enumerate(lines), "id long, line string")
    ).count()
    assert n_duplicates > 5980 if digits == 4 else n_duplicates < 10
    assert met[0] < 6000**2 / 100


def test_line_deduplication_matches_brute_force(spark):
    rng = random.Random(9)
    base_lines = [random_prose(rng, size) for size in (1, 2, 4, 5, 6, 9)] + ["", " "]
    texts = [
        "\n".join(
            apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 3))
            for _ in range(6)
        )
        for _ in range(30)
    ]
    rows = with_edge_case_rows(texts)
    seen = set()
    expected = {}
    for doc_id, text in sorted(set(rows), key=lambda row: rank(row[0])):
        retained_lines, kinds = [], []
        for line in (text or "").split("\n"):
            candidates = (other for other in seen if abs(len(other) - len(line)) <= 2)
            is_near_duplicate = any(
                edit_distance(line, other) <= min(2, len(line) // 10, len(other) // 10)
                for other in candidates
            )
            kinds.append(
                "blank"
                if not words(line)
                else "exact" if line in seen else "near" if is_near_duplicate else "new"
            )
            retained_lines += [line] if kinds[-1] in ("blank", "new") else []
            seen.add(line)
        line_counts = (
            len(kinds) - kinds.count("blank"),
            kinds.count("exact"),
            kinds.count("near"),
        )
        expected[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            *line_counts,
        )
    assert all(map(any, zip(*expected.values())))
    assert_same_rows(
        remove_repeated_lines(documents(spark, rows)).drop("removed_lines"),
        map(expected.get, rows),
    )


def test_compares_long_lines_in_full_and_drops_emptied_documents(spark):
    line = random_prose(random.Random(10), 10_000)
    rows = [
        (1, line),
        (2, f"X{line[1:-1]}X\n \n"),
        (3, f"{line[:-3]}XYZ"),
        (4, ""),
        (5, None),
        (6, f"new\n{line}"),
    ]
    assert_same_rows(
        drop_repeated_lines(documents(spark, rows)), [rows[0], *rows[2:5], (6, "new")]
    )
