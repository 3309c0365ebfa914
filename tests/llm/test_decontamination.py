import random
import re
from itertools import groupby

import pytest

from edgeloom.llm import decontamination
from edgeloom.llm.decontamination import drop_contaminated, find_contamination
from edgeloom.llm.queries import read_table
from edgeloom.llm.slots import NAME, NUMBER, UNIT, canonicalize_tokens
from tests.comparison import assert_same_rows
from tests.graphs import table
from tests.llm.corpora import documents, random_prose, with_edge_case_rows, words

# Synthetic questions written for these tests.
QUESTION_TEMPLATE = (
    "{} gave {} {} {} of flour, so {} asked {} for {} {} back and {} thanked {} warmly."
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Anna", "Bob", 12, "kg", "Anna", "Bob", 5, "kg", "Anna", "Bob"
)
SHORT_QUESTION = "What is the capital of the smallest moon base?"


def benchmark(spark, items):
    return table(spark, items, "item_id long, text string")


def test_canonicalizes_numbers_names_and_units_to_typed_slots():
    forms = [
        form
        for form, _ in canonicalize_tokens(
            "If Zoë pays $1,200.50 for three 5km RIDES, she's glad"
        )
    ]
    assert forms == [
        "if",
        NAME,
        "pays",
        UNIT,
        NUMBER,
        "for",
        NUMBER,
        NUMBER,
        UNIT,
        "rides",
        "they",
        "s",
        "glad",
    ]


def test_flags_consistent_slot_substitutions_but_not_inconsistent_ones(spark):
    rng = random.Random(6)
    numeric_text = " ".join(map(str, range(100, 120)))
    texts = {
        "copied": f"{random_prose(rng, 20_000)} {ORIGINAL_QUESTION}\n{random_prose(rng, 9)}",
        "shouted": ORIGINAL_QUESTION.upper().replace(",", " ; "),
        "refilled": QUESTION_TEMPLATE.format(
            "Chen",
            "Dara",
            "7.5",
            "pounds",
            "Chen",
            "Dara",
            "one",
            "pound",
            "Chen",
            "Dara",
        ),
        "scrambled": QUESTION_TEMPLATE.format(
            "Chen", "Dara", 3, "kg", "Eli", "Fay", 3, "miles", "Gus", "Hal"
        ),
        "short item": f"well, {SHORT_QUESTION.lower()} nobody knows",
        "fragment": " ".join(ORIGINAL_QUESTION.split()[:12]),
        "same figures": numeric_text,
        "other figures": " ".join(map(str, range(300, 340))),
        "too short": "yes or no",
    }
    benchmark_df = benchmark(
        spark,
        [
            (1, ORIGINAL_QUESTION),
            (2, SHORT_QUESTION),
            (3, numeric_text),
            (4, "yes or no"),
            (5, None),
            (6, ORIGINAL_QUESTION),
        ],
    )
    docs_df = table(
        spark,
        [(n, *pair) for n, pair in enumerate(texts.items())],
        "doc_id long, kind string, text string",
    )
    results = {
        row.kind: row for row in find_contamination(docs_df, benchmark_df).collect()
    }
    flagged = {kind: row.item_ids for kind, row in results.items() if row.contaminated}
    assert flagged == {
        "copied": [1, 6],
        "shouted": [1, 6],
        "refilled": [1, 6],
        "short item": [2],
        "same figures": [3],
    }
    assert {
        kind: (row.n_weak, row.weak_item_ids)
        for kind, row in results.items()
        if row.weak_item_ids
    } == {"too short": (1, [4])}
    assert (
        results["refilled"].n_refilled
        == results["copied"].n_verbatim
        == results["scrambled"].n_inconsistent
        == 8
    )


def test_detects_short_and_numeric_items_and_distinguishes_operators(spark):
    items = [
        "Who wrote the novel Moby Dick?",
        "Tom has 5 kg, Ann has 12 kg and Bob has 7 kg.",
        "Paris",
    ]
    items += [
        "What is 12 + 7 if you work it out?",
        "What is 12 * 7 if you work it out?",
    ]
    expected = {
        "He asked: **Who wrote the novel Moby Dick?**": ([0], []),
        "Who wrote the novel Jane Eyre?": ([], [0]),
        "Joe has 6 kg, Sue has 13 kg and Max has 8 kg.": ([1], []),
        "in Paris, not in Rome": ([], [2]),
        "What is 12 * 7 if you work it out?": ([4], []),
        "What is 3×4 if you work it out?": ([4], []),
        "What is 12-7 if you work it out?": ([], []),
    }
    result_df = find_contamination(
        documents(spark, [*enumerate(expected)]), benchmark(spark, [*enumerate(items)])
    )
    assert {
        row.text: (row.item_ids, row.weak_item_ids) for row in result_df.collect()
    } == expected


def test_recall_and_precision_on_injected_questions_with_substituted_values(spark):
    rng = random.Random(28)
    names = ["Anna", "Bob", "Li Wei", "Zoë", "Jean-Luc", "Mary Jane"]
    units = ["kg", "miles", "dollars", "hours"]

    def make_template(n_clauses):
        """Build a question template whose clauses each have one or two literal words and up to three slots."""
        clauses = [
            f"{{name[{n}]}} {random_prose(rng, 1)} {{number[{n}]}} {{unit}}"
            for n in range(n_clauses)
        ]
        return (
            ", ".join(
                f"{random_prose(rng, rng.randint(0, 1))} {clause}" for clause in clauses
            )
            + f" {random_prose(rng, 2)}?"
        )

    def fill_template(template):
        numbers = rng.sample([*range(100), "2.5", "twenty-five", "1,200"], 6)
        return template.format(
            name=rng.sample(names, 6), number=numbers, unit=rng.choice(units)
        )

    templates = [make_template(rng.randint(2, 6)) for _ in range(600)]
    rows = [
        (
            doc_id,
            f"{random_prose(rng, 80)} {fill_template(template)} {random_prose(rng, 80)}",
        )
        for doc_id, template in enumerate(templates)
    ]
    result_df = find_contamination(
        documents(spark, rows),
        benchmark(spark, [*enumerate(map(fill_template, templates[:300]))]),
    )
    assert_same_rows(
        result_df.where("contaminated").select("doc_id", "item_ids"),
        [(n, [n]) for n in range(300)],
    )


def test_slot_values_may_differ_in_word_count_between_document_and_item(spark):
    def make_question(giver, recipient, amount, asker=None):
        return QUESTION_TEMPLATE.format(
            giver,
            recipient,
            amount,
            "kg",
            asker or giver,
            recipient,
            5,
            "kg",
            giver,
            recipient,
        )

    def count_matches(item, *texts):
        result_df = find_contamination(
            documents(spark, [*enumerate(texts)]), benchmark(spark, [(1, item)])
        )
        return [
            (row.n_refilled, row.n_inconsistent) for row in sorted(result_df.collect())
        ]

    multiword = make_question("Mary Jane", "Jean-Luc Martin", "twenty-five")
    prefixed = f"Exercise: {make_question('Li Wei', 'Bo', 'two hundred')}"
    other_asker = make_question("Mary Jane", "Bo", 3, asker="Jane Mary")
    punctuated = make_question("Mary, Jane", "Jean. Luc", "20, 5")
    # Five of the eight windows contain both the asker and the giver.
    assert count_matches(
        ORIGINAL_QUESTION, multiword, prefixed, other_asker, punctuated
    ) == [(8, 0), (8, 0), (3, 5), (0, 0)]
    assert count_matches(multiword, ORIGINAL_QUESTION, prefixed) == [(8, 0), (8, 0)]


def test_detects_short_question_preceded_by_a_name(spark):
    template = "{0} has {1} apples and eats what {0} does not sell"
    docs_df = documents(spark, [(1, f"Homework\n{template.format('Chen', 4)}")])
    assert drop_contaminated(
        docs_df, benchmark(spark, [(1, template.format("Anna", 9))])
    ).isEmpty()


@pytest.mark.parametrize("filter_cells", [1 << 21, 1])
def test_counts_match_brute_force_regardless_of_filter_saturation(
    spark, monkeypatch, filter_cells
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", filter_cells)
    rng = random.Random(7)

    def random_text(size):
        return " ".join(
            rng.choices(
                ["Ann", "Bo", "Bo,", "3", "4", "kg", "has", "has", "of", "of"], k=size
            )
        )

    def tokenize(text):
        """Return two lists of (start, form, value) tokens: unmerged, and with runs of same-type slots merged."""
        unmerged, merged, at_boundary = [], [], True
        for word in words(text):
            for value in re.findall(r"[^\W_]+", word.lower()):
                form = {
                    "ann": NAME,
                    "bo": NAME,
                    "3": NUMBER,
                    "4": NUMBER,
                    "kg": UNIT,
                }.get(value, value)
                unmerged.append((len(unmerged), form, value))
                if not at_boundary and form != value and form == merged[-1][1]:
                    merged[-1] = (*merged[-1][:2], f"{merged[-1][2]} {value}")
                else:
                    merged.append(unmerged[-1])
                at_boundary = False
            at_boundary |= word[-1] in ".,:;!?)]"
        return unmerged, merged

    def sliding_windows(tokens, size):
        return [
            tuple(zip(*tokens[start : start + size]))
            for start in range(len(tokens) - size + 1)
        ]

    def item_windows(tokens):
        return sliding_windows(tokens, min(5, len(tokens)))

    def evidence_score(forms):
        n_literals = sum(form[0] != "<" for form in forms)
        return n_literals and 3 * n_literals + sum(
            form[0] == "<" for form, _ in groupby(forms)
        )

    items = [
        (item_id, random_text(size))
        for item_id, size in enumerate((1, 2, 4, 5, 9, 20, 20))
    ]
    canonical_windows = [
        (n, *window[1:])
        for n, item in items
        for tokens in tokenize(item)
        for window in item_windows(tokens)
    ]
    verbatim_windows = [
        (n, window[2])
        for n, item in items
        for window in item_windows(tokenize(item)[0])
    ]
    rows = with_edge_case_rows([random_text(size) for size in range(3, 90, 3)])
    expected = []
    for doc_id, doc_text in rows:
        (unmerged, merged), hits = tokenize(doc_text), []
        for item, values in verbatim_windows:
            starts = (
                starts[0]
                for starts, _, doc_values in sliding_windows(unmerged, len(values))
                if doc_values == values
            )
            hits += [(0 if len(values) >= 3 else 3, start, item) for start in starts]
        for item, forms, values in canonical_windows:
            for (start, *_), doc_forms, doc_values in sliding_windows(
                unmerged, len(forms)
            ) + sliding_windows(merged, len(forms)):
                is_consistent = (
                    len({*zip(values, doc_values)})
                    == len({*values})
                    == len({*doc_values})
                )
                if doc_forms == forms and evidence_score(forms) >= (
                    1 if is_consistent else 9
                ):
                    hits.append(
                        (
                            (
                                3
                                if evidence_score(forms) < 9
                                else 1 if is_consistent else 2
                            ),
                            start,
                            item,
                        )
                    )
        kinds = [
            *{start: kind for kind, start, _ in sorted(hits, reverse=True)}.values()
        ]
        strong_ids, weak_ids = (
            {item for kind, _, item in hits if kind in kind_group}
            for kind_group in ((0, 1), (3,))
        )
        expected.append(
            (
                doc_id,
                bool(strong_ids),
                *map(kinds.count, range(4)),
                sorted(strong_ids),
                sorted(weak_ids - strong_ids),
            )
        )
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), window=5, min_evidence=3
    )
    assert all(map(any, zip(*expected)))
    assert_same_rows(result_df.drop("text"), expected)


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_flags_verbatim_items_in_corpus_with_few_false_positives(spark, medium_data):
    benchmark_df = read_table(spark, medium_data, "benchmark")
    item_texts = [row.text for row in benchmark_df.collect()]
    results = find_contamination(read_table(spark, medium_data), benchmark_df).collect()
    verbatim_ids = {
        row.doc_id
        for row in results
        if any(item_text in row.text for item_text in item_texts)
    }
    flagged_ids = {row.doc_id for row in results if row.contaminated}
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(verbatim_ids)
    )
