"""Quality rules as a cascade: the first rule that rejects a document spares it all the later ones.

The order comes from a sample, on which every rule is timed and its rejections are counted. It
decides what the cascade costs and never which documents it keeps. All of it is Spark expressions.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.documents import Corpus, text_or_empty
from edgeloom.llm.expressions import let, record, extract_words
from edgeloom.llm.text_measures import (
    Document,
    Measure,
    n_capital_runs,
    n_dup_lines,
    n_letter_words,
    n_lines,
    n_repeat_words,
    n_symbols,
    n_words,
    word_chars,
)
from edgeloom.runtime.snapshots import materialize

# A rule that is faster than this over the whole sample cannot be told from a free one.
MIN_COST_SECONDS = 0.005
MIN_WORDS = 50


@dataclass(frozen=True)
class Rule:
    """A reason to reject a document. A null from ``rejects`` does not reject."""

    name: str
    rejects: Callable[[Document], Column]


@dataclass(frozen=True)
class Estimate:
    """The share of the sample that a rule rejects, and the seconds that it takes over the sample."""

    rule: Rule
    rejected: float
    seconds: float


BASE_RULES = (
    Rule("too_short", lambda doc: doc[n_words] < MIN_WORDS),
    Rule("repetitive", lambda doc: 100 * doc[n_repeat_words] > 50 * doc[n_words]),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "odd_word_length",
        lambda doc: ~F.try_divide(doc[word_chars], doc[n_words]).between(2, 15),
    ),
    Rule("symbols", lambda doc: 100 * doc[n_symbols] > 10 * doc[n_words]),
    Rule("repeated_lines", lambda doc: 100 * doc[n_dup_lines] > 50 * doc[n_lines]),
    Rule("shouting", lambda doc: 100 * doc[n_capital_runs] > 30 * doc[n_words]),
    Rule("few_letters", lambda doc: 100 * doc[n_letter_words] < 80 * doc[n_words]),
)


def judge_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[Measure] = (),
    sample_size: int = 1000,
) -> DataFrame:
    """The documents with ``kept``, which is true if no rule rejects them, and a column per measure in ``report``.

    Reported measures are taken of every document, so they cost the rules nothing. Any other is taken
    only of the documents that get as far as its rule. About ``sample_size`` documents settle the order.

    A null text is empty, so the default rules reject it. Every row is judged on its own whatever its
    id, other columns pass through unless a result replaces them, and no rows give no rows.
    """
    corpus = Corpus(documents)
    ordered = [
        estimate.rule
        for estimate in estimate_rules(documents, rules, report, sample_size)
    ]

    def judge(words: Column) -> Column:
        def verdict(values: Column) -> Column:
            known = {measure: values[number] for number, measure in enumerate(report)}
            kept = passes_cascade(ordered, Document(text_or_empty(), words, known))
            return record(
                **{measure.__name__: value for measure, value in known.items()},
                kept=kept
            )

        return let(_compute_measures(words, report), verdict)

    judged = corpus.rows.select(
        "*", F.inline(F.transform(F.array(extract_words(text_or_empty())), judge))
    )
    return corpus.restore(judged, *(measure.__name__ for measure in report), "kept")


def drop_low_quality(
    documents: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_size: int = 1000
) -> DataFrame:
    """The rows that :func:`judge_quality` keeps, with the columns that they came with."""
    corpus = Corpus(documents)
    return corpus.restore(
        judge_quality(corpus.rows, rules, sample_size=sample_size).where("kept")
    )


def passes_cascade(rules: Sequence[Rule], document: Document) -> Column:
    """Whether no rule rejects the document. A CASE fixes the order, where the optimizer may reorder an AND."""
    verdict = F.when(F.lit(False), False)
    for rule in rules:
        verdict = verdict.when(rule.rejects(document), False)
    return verdict.otherwise(True)


def estimate_rules(
    documents: DataFrame,
    rules: Sequence[Rule],
    known: Sequence[Measure] = (),
    sample_size: int = 1000,
) -> list[Estimate]:
    """Each rule's selectivity and cost on about ``sample_size`` documents, most rejections per second first.

    A rule's cost is what it adds to splitting the texts into words and taking the ``known`` measures.
    """
    fraction = min(1.0, sample_size / max(1, documents.count()))
    drawn = (
        Corpus(documents).texts().select("text").sample(fraction, seed=0).repartition(1)
    )
    sample = materialize(
        drawn.withColumn(
            "known",
            let(extract_words(F.col("text")), lambda w: _compute_measures(w, known)),
        )
    )
    values = {measure: F.col("known")[number] for number, measure in enumerate(known)}

    def run(tried: Sequence[Rule]) -> tuple[list[int], float]:
        def outcomes(words: Column) -> Column:
            document = Document(F.col("text"), words, values)
            return F.array(
                F.size(words) > 0, *(rule.rejects(document) for rule in tried)
            )

        rows = sample.frame.select(
            F.explode(
                F.transform(F.array(extract_words(F.col("text"))), outcomes)
            ).alias("outcomes")
        )
        counts = rows.coalesce(1).agg(
            *(F.count_if(F.col("outcomes")[number]) for number in range(len(tried) + 1))
        )
        started = time.perf_counter()
        return list(counts.collect()[0][1:]), time.perf_counter() - started

    try:
        # Counting for all rules at once also warms up their code before they are timed.
        rejections, _ = run(rules)
        baseline, *seconds = (
            run(tried)[1] for tried in ([], *([rule] for rule in rules))
        )
    finally:
        sample.discard()
    baseline = min([baseline, *seconds])
    estimates = [
        Estimate(
            rule,
            rejected / max(1, sample.rows),
            max(MIN_COST_SECONDS, spent - baseline),
        )
        for rule, rejected, spent in zip(rules, rejections, seconds)
    ]
    return sorted(
        estimates,
        key=lambda estimate: (-estimate.rejected / estimate.seconds, estimate.seconds),
    )


def _compute_measures(words: Column, measures: Sequence[Measure]) -> Column:
    document = Document(text_or_empty(), words)
    return F.array(*(document[measure] for measure in measures)).cast("array<long>")
