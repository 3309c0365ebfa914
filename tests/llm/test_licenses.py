import math
import random
import re
from collections import Counter
from itertools import product

import pytest

from edgeloom.llm.license_templates import (
    BASE_TEMPLATES,
    DEFAULT_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from edgeloom.llm.licenses import scan_licenses
from tests.comparison import assert_same_rows, physical_plan
from tests.llm.corpora import documents, lower_ascii, random_prose, with_edge_case_rows

LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_template_matches(texts):
    """Yield the labels and best score of each text by matching every template at every position."""
    doc_freq = Counter(word for text in texts for word in set(split(text)))
    for doc_words in map(split, texts):
        matches, doc_vocab = [], set(doc_words)
        for template in (*BASE_TEMPLATES, *DEFAULT_TEMPLATES):
            template_words, phrases = split(template.text), [
                *map(split, template.key_phrases or [template.text])
            ]
            if not doc_vocab >= {*phrases[0]}:
                continue
            offsets = [
                next(
                    i for i in range(99) if template_words[i:][: len(phrase)] == phrase
                )
                for phrase in phrases
            ]
            idf = [
                math.log((len(texts) + 2) / (doc_freq[word] + 1))
                for word in template_words
            ]
            rare_indices = sorted(range(len(template_words)), key=lambda i: -idf[i])[
                : 8 if template.key_phrases else 2
            ]
            rare_indices = {
                *rare_indices,
                max(
                    range(offsets[0], offsets[0] + len(phrases[0])), key=idf.__getitem__
                ),
            }

            def occurs_near(phrase, pos, tolerance=4):
                return any(
                    doc_words[i : i + len(phrase)] == phrase
                    for i in range(max(0, pos - tolerance), pos + tolerance + 1)
                )

            for start in (
                pos - offsets[0]
                for pos in range(len(doc_words))
                if occurs_near(phrases[0], pos, 0)
            ):
                score = sum(
                    idf[i]
                    for i in rare_indices
                    if occurs_near([template_words[i]], start + i)
                ) / sum(idf[i] for i in rare_indices)
                if round(score, 6) >= 0.6 and all(
                    occurs_near(phrase, start + offset)
                    for phrase, offset in zip(phrases, offsets)
                ):
                    span = {
                        *range(
                            start + offsets[0], start + offsets[-1] + len(phrases[-1])
                        )
                    }
                    matches.append((template, span, round(score, 6)))
        superseded = [
            match
            for match, other in product(matches, matches)
            if match[1] & other[1] and len(match[1]) < len(other[1])
        ]
        retained = [
            match
            for match in matches
            if match[0] in BASE_TEMPLATES or match not in superseded
        ]
        yield ",".join(sorted({match[0].label for match in retained})), max(
            (match[2] for match in retained), default=0.0
        )


def expected_license_findings(text):
    doc_words = split(text)
    matches = [
        (pos, label)
        for phrase, label in LICENSE_PHRASES.items()
        for pos in range(len(doc_words))
        if doc_words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    positions = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(doc_words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


@pytest.mark.parametrize("rare_words", [8, 1])
def test_base_license_findings_match_brute_force(spark, rare_words):
    rng = random.Random(15)
    fragments = [
        "GNU general ",
        "Public\n",
        "LICENSE.",
        "license ",
        "cc-",
        "CC ",
        "by_",
        "mit ",
        "apache/",
        "é",
        "7 ",
    ]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(120)]
    rows = with_edge_case_rows(
        [
            *texts,
            *LICENSE_PHRASES,
            "cc by " * 10_000,
            f"{random_prose(rng, 20_000)} MIT License",
            "mİt license",
        ]
    )
    result_df = scan_licenses(documents(spark, rows), rare_words=rare_words)
    base_df = result_df.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"
    )
    assert_same_rows(
        base_df, [(doc_id, *expected_license_findings(text)) for doc_id, text in rows]
    )
    for row in result_df.select("base_labels", "labels", "score").collect():
        assert {*row.base_labels.split(",")} <= {"", *row.labels.split(",")}
        assert 0 < row.score <= 1 if row.labels else row.score == 0


def test_notice_matching_tolerates_small_edits_but_requires_key_phrases(spark):
    notice = NOTICE_TEMPLATES[0].text
    # Synthetic variants of a public license notice.
    labels_by_text = {
        notice.upper().replace(" ", "\n * "): "mit",
        notice.replace("any person", "any natural person").replace(
            "associated", "related"
        ): "mit",
        notice.replace("without restriction", "under restriction"): "",
        "Permission is hereby granted "
        + "to nobody " * 11
        + "at all without restriction": "",
        " ".join(sorted(notice.split())): "",
        "Licensed under CC BY-NC 4.0. All rights reserved.": "all-rights-reserved,cc-by,cc-by-nc",
        "the GNU Lesser General Public License": "lgpl",
        **{
            f"Copyright nobody. {template.text}.": template.label
            for template in NOTICE_TEMPLATES
        },
    }
    result_df = scan_licenses(documents(spark, list(enumerate(labels_by_text))))
    results = sorted(result_df.collect())
    assert {row.text: row.labels for row in results} == labels_by_text
    assert results[0].score == 1 and 0.6 <= results[1].score < 1
    assert not re.search("Exchange|from_json", physical_plan(result_df))


def test_assigns_most_specific_label_to_tags_names_and_notices(spark):
    grant_clause = "under the terms of the GNU {} Public License as published by the Free Software Foundation"
    or_later_clause = "of the License, or (at your option) any later version."
    labels_by_text = {
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": "cc-by-nc-nd",
        "Creative Commons Attribution 4.0 and https://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by,cc-by-nc-sa",
        "CC-BY-NC-SA-4.0": "cc-by,cc-by-nc-sa",
        "// SPDX-License-Identifier: MIT": "mit",
        "# SPDX-License-Identifier: MIT-0 OR Apache-2.0": "apache-2.0,mit-0",
        "GPL-3.0-or-later": "gpl-3.0-or-later",
        "BSD 3-Clause License, or the 2-Clause BSD License": "bsd-2-clause,bsd-3-clause",
        "Eclipse Public License 2.0": "epl-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
        f"{grant_clause.format('General')}, either version 3 {or_later_clause}": "gpl,gpl-3.0-or-later",
        f"{grant_clause.format('Lesser General')}; either version 2.1 {or_later_clause}": "lgpl-2.1-or-later",
        f"{grant_clause.format('General')}; version 2.": "gpl,gpl-2.0",
        "she took some artistic license mit dem Text": "",
    }
    assert (
        dict(
            scan_licenses(documents(spark, [*enumerate(labels_by_text)]))
            .select("text", "labels")
            .collect()
        )
        == labels_by_text
    )


def test_labels_and_scores_of_edited_notices_match_brute_force(spark):
    rng = random.Random(33)
    notices = [template for template in DEFAULT_TEMPLATES if template.key_phrases]

    def perturb(template):
        """Return the template text with random words deleted, replaced or inserted."""
        return " ".join(
            rng.choices([word, "", "x", f"{word} x y"], [30, 1, 1, 1])[0]
            for word in split(template.text)
        )

    texts = [
        f"{perturb(rng.choice(notices))} {perturb(rng.choice(notices))}"
        for _ in range(400)
    ]
    texts += [
        f"{perturb(template)} {random_prose(rng, 2)}" for template in DEFAULT_TEMPLATES
    ]
    expected = [
        (doc_id, *match)
        for doc_id, match in enumerate(brute_force_template_matches(texts))
    ]
    assert len({score for *_, score in expected}) > 20
    assert_same_rows(
        scan_licenses(documents(spark, [*enumerate(texts)])).select(
            "doc_id", "labels", "score"
        ),
        expected,
    )


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            documents(spark, []),
            [LicenseTemplate("own", "use it freely", ("sell it",))],
        )
