"""Detect license names and notices with a positional index of their rarest words, using only Spark expressions.

Each template is indexed by the words with the highest inverse document frequency (IDF) in the corpus,
along with their offsets in the template. Every document word found in the index votes for a start
position of each template it is indexed for. Votes that agree on a start position form a candidate,
which is then verified against the template's key phrases. The index is only as large as the templates
and is embedded in the query plan, so no text is shuffled.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.documents import Corpus, text_or_empty
from edgeloom.llm.expressions import (
    index_range,
    let,
    lower_ascii,
    record,
    split_runs,
    extract_words,
)
from edgeloom.llm.license_templates import (
    BASE_TEMPLATES,
    DEFAULT_TEMPLATES,
    LicenseTemplate,
)

# After lowercasing, a word is a run of a-z, digits and non-ASCII characters.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Maximum number of indexed words for a template that must match verbatim.
WORDS_PER_NAME = 2


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    rare_words: int = 8,
    min_score: float = 0.6,
    slack: int = 4,
) -> DataFrame:
    """Annotate documents with the licenses they name or quote, using the four base templates plus ``templates``.

    Each entry in ``matches`` has ``word`` (the 0-based start of its first key phrase), ``end`` (the end of its
    last key phrase), ``label``, ``score`` and ``is_base``. The score is the IDF-weighted fraction of the
    template's ``rare_words`` rarest words found within ``slack`` words of their expected positions, and must
    be at least ``min_score``. A template without key phrases only matches verbatim. A non-base match is
    dropped if a longer match overlaps it, so "Attribution-NonCommercial" is not reported as plain
    attribution.

    The summary columns are ``n_words``; ``n_base``, the number of base matches; ``first_word`` and
    ``last_word``, the positions of the first and last base match, or null; ``base_labels`` and ``labels``,
    distinct, sorted and comma-separated; and ``score``, the highest match score, or 0.

    Null text is treated as empty. Each row is scanned independently regardless of its ID. Other columns
    pass through unless an output column overwrites them. Empty input returns an empty result.
    """
    corpus = Corpus(documents)
    templates = [*BASE_TEMPLATES, *templates]
    words = extract_words(lower_ascii(text_or_empty()), LICENSE_WORD_PATTERN)
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.text)}
    )
    index = _TemplateIndex(
        templates, _compute_idf(corpus.rows, words, vocabulary), rare_words
    )

    def scan_words(words: Column) -> Column:
        return let(
            index.matches(words, min_score, slack),
            lambda matches: _summarize_matches(words, matches),
        )

    scanned_df = corpus.rows.select(
        "*", F.inline(F.transform(F.array(words), scan_words))
    )
    return corpus.restore(scanned_df, *scanned_df.columns[len(corpus.rows.columns) :])


class _TemplateIndex:
    """Inverted index of each template's rarest words, plus the metadata needed to verify candidates."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        rarity: Mapping[str, float],
        rare_words: int,
    ):
        postings, metadata = defaultdict(list), []
        for template_id, template in enumerate(templates):
            words = _tokenize(template.text)
            phrases = [
                _locate_key_phrase(_tokenize(phrase), words)
                for phrase in template.key_phrases or [template.text]
            ]
            offsets_by_idf = sorted(
                range(len(words)), key=lambda offset: -rarity[words[offset]]
            )
            # Always index a word of the first key phrase so that every occurrence of that phrase gets a vote.
            anchor_offset = next(
                offset
                for offset in offsets_by_idf
                if 0 <= offset - phrases[0]["offset"] < len(phrases[0]["words"])
            )
            top_k = (
                rare_words if template.key_phrases else min(rare_words, WORDS_PER_NAME)
            )
            indexed_offsets = sorted({anchor_offset, *offsets_by_idf[:top_k]})
            for offset in indexed_offsets:
                postings[words[offset]].append(
                    {"template": template_id, "offset": offset}
                )
            total_idf = sum(rarity[words[offset]] for offset in indexed_offsets)
            terms = [
                {"offset": i, "word": words[i], "weight": rarity[words[i]] / total_idf}
                for i in indexed_offsets
            ]
            end = max(phrase["offset"] + len(phrase["words"]) for phrase in phrases)
            is_base = template_id < len(BASE_TEMPLATES)
            metadata.append(
                {
                    "label": template.label,
                    "is_base": is_base,
                    "end": end,
                    "rare": terms,
                    "phrases": phrases,
                }
            )

        self._words = list(postings)
        self._longest = max(entry["end"] for entry in metadata)
        self._postings = _nested_literal(
            postings, "map<string, array<struct<template: int, offset: int>>>"
        )
        self._templates = _nested_literal(
            metadata,
            "array<struct<label: string, is_base: boolean, end: int, "
            "rare: array<struct<offset: int, word: string, weight: double>>, "
            "phrases: array<struct<offset: int, words: array<string>>>>>",
        )

    def matches(self, words: Column, min_score: float, slack: int) -> Column:
        """Return the verified template matches in ``words``."""

        def get_votes(position: Column) -> Column:
            def build_vote(posting: Column) -> Column:
                return record(
                    template=posting["template"],
                    start=position - posting["offset"],
                    offset=posting["offset"],
                )

            return F.transform(self._postings[words[position]], build_vote)

        def starts_new_candidate(previous: Column, vote: Column) -> Column:
            return (vote["template"] != previous["template"]) | (
                vote["start"] - previous["start"] > slack
            )

        hit_positions = F.filter(
            index_range(F.size(words)),
            lambda position: words[position].isin(self._words),
        )
        candidates = split_runs(
            F.sort_array(F.flatten(F.transform(hit_positions, get_votes))),
            starts_new_candidate,
        )
        verified_matches = F.transform(
            candidates, lambda votes: self._verified(votes, words, min_score, slack)
        )
        return _filter_most_specific_matches(F.flatten(verified_matches), self._longest)

    def _verified(
        self, votes: Column, words: Column, min_score: float, slack: int
    ) -> Column:
        """Verify the start positions proposed by one candidate's ``votes`` and return the resulting matches."""
        template = self._templates[votes[0]["template"]]
        first_phrase = template["phrases"][0]

        def phrase_matches_at(phrase: Column, start: Column) -> Column:
            position = start + phrase["offset"]
            is_match = (
                F.slice(words, position + 1, F.size(phrase["words"])) == phrase["words"]
            )
            return F.when(position >= 0, is_match).otherwise(False)

        def has_key_phrases(start: Column) -> Column:
            nearby_starts = F.sequence(start - slack, start + slack)
            has_all_phrases = F.forall(
                template["phrases"],
                lambda phrase: F.exists(
                    nearby_starts, lambda pos: phrase_matches_at(phrase, pos)
                ),
            )
            return phrase_matches_at(first_phrase, start) & has_all_phrases

        def sum_weights(predicate: Callable[[Column], Column]) -> Column:
            return F.aggregate(
                F.filter(template["rare"], predicate),
                F.lit(0.0),
                lambda acc, term: acc + term["weight"],
            )

        def build_match(start: Column) -> Column:
            nearby_starts = F.sequence(start - slack, start + slack)
            score = sum_weights(
                lambda term: F.exists(
                    nearby_starts,
                    lambda pos: F.get(words, pos + term["offset"]) == term["word"],
                )
            )
            span = {
                "word": start + first_phrase["offset"],
                "end": start + template["end"],
            }
            return record(
                **span,
                label=template["label"],
                score=F.round(score, 6),
                is_base=template["is_base"],
            )

        # The combined weight of the candidate's votes is an upper bound on the score of any start position.
        max_score = sum_weights(
            lambda term: F.array_contains(votes["offset"], term["offset"])
        )
        starts = F.when(
            max_score >= min_score - 1e-6, F.array_distinct(votes["start"])
        ).otherwise(F.array())
        return F.filter(
            F.transform(F.filter(starts, has_key_phrases), build_match),
            lambda match: match["score"] >= min_score,
        )


def _filter_most_specific_matches(matches: Column, max_match_length: int) -> Column:
    """Drop non-base matches that overlap a longer match. Matches are bucketed by position to compare only nearby ones."""

    def is_longer_overlap(other: Column, match: Column) -> Column:
        overlaps = (other["word"] < match["end"]) & (match["word"] < other["end"])
        return overlaps & (other["end"] - other["word"] > match["end"] - match["word"])

    def filter_buckets(buckets: Column) -> Column:
        def filter_bucket(bucket: Column, index: Column) -> Column:
            neighbors = F.flatten(F.slice(buckets, F.greatest(index, F.lit(1)), 3))
            return F.filter(
                bucket,
                lambda match: match["is_base"]
                | ~F.exists(neighbors, lambda other: is_longer_overlap(other, match)),
            )

        return F.flatten(F.transform(buckets, filter_bucket))

    def starts_new_bucket(previous: Column, match: Column) -> Column:
        return F.floor(previous["word"] / max_match_length) != F.floor(
            match["word"] / max_match_length
        )

    return let(split_runs(F.sort_array(matches), starts_new_bucket), filter_buckets)


def _summarize_matches(words: Column, matches: Column) -> Column:
    def format_labels(selected_matches: Column) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(selected_matches["label"])), ","
        )

    base_matches = F.filter(matches, lambda match: match["is_base"])
    return record(
        n_words=F.size(words).cast("long"),
        n_base=F.size(base_matches).cast("long"),
        first_word=F.array_min(base_matches["word"]).cast("long"),
        last_word=F.array_max(base_matches["word"]).cast("long"),
        base_labels=format_labels(base_matches),
        labels=format_labels(matches),
        score=F.coalesce(F.array_max(matches["score"]), F.lit(0.0)),
        matches=matches,
    )


def _compute_idf(
    df: DataFrame, words: Column, vocabulary: list[str]
) -> dict[str, float]:
    """Compute the smoothed IDF of each template word over all rows. Only one count per word is collected to the driver."""
    present_words = F.array_distinct(
        F.filter(words, lambda word: word.isin(vocabulary))
    )
    # Each row also emits an empty-string sentinel, which gives the total row count in the same pass.
    words_df = df.select(
        F.explode(F.concat(present_words, F.array(F.lit("")))).alias("word")
    )
    doc_counts = dict(words_df.groupBy("word").count().collect())
    return {
        word: math.log((doc_counts.get("", 0) + 2) / (doc_counts.get(word, 0) + 1))
        for word in vocabulary
    }


def _tokenize(text: str) -> list[str]:
    return re.findall(LICENSE_WORD_PATTERN, text.encode().lower().decode())


def _locate_key_phrase(phrase: list[str], words: list[str]) -> dict:
    for offset in range(len(words)):
        if phrase and words[offset : offset + len(phrase)] == phrase:
            return {"offset": offset, "words": phrase}
    raise ValueError(
        f"The key phrase {' '.join(phrase)!r} is empty or not part of its template"
    )


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal from JSON, which the optimizer parses only once."""
    return F.from_json(F.lit(json.dumps(value)), schema)
