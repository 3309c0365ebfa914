import random
from collections import Counter

from pyspark.sql import functions as F

from edgeloom.llm import text_measures as measures
from edgeloom.llm.expressions import extract_words
from edgeloom.llm.quality import (
    DEFAULT_RULES,
    Rule,
    drop_low_quality,
    estimate_rules,
    judge_quality,
    passes_cascade,
)
from edgeloom.llm.queries import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, random_prose, with_edge_case_rows, words


def counts(text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_measures_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "é# ", "\n", "\n", " "], k=size))
        for size in range(60)
    ]
    rows = with_edge_case_rows(
        [*texts, "a a a", "a a a a", random_prose(rng, 30_000), "again and " * 20_000]
    )
    report = (
        measures.n_words,
        measures.word_chars,
        measures.n_symbols,
        measures.n_dup_lines,
        measures.n_repeat_words,
    )
    result_df = judge_quality(documents(spark, rows), rules=(), report=report).drop(
        "text"
    )
    assert_same_rows(
        result_df, [(doc_id, *counts(text), True) for doc_id, text in rows]
    )


def test_each_default_rule_rejects_only_its_target_document(spark):
    rng = random.Random(2)
    # Synthetic low-quality texts, each violating exactly one rule.
    text_by_rule = {
        "too_short": random_prose(rng, 49),
        "repetitive": f"{random_prose(rng, 40)} " * 2,
        "odd_word_length": " ".join(word * 6 for word in random_prose(rng, 60).split()),
        "symbols": random_prose(rng, 60).replace(" ", "# "),
        "repeated_lines": random_prose(rng, 90) + "\nmenu" * 5,
        "shouting": random_prose(rng, 60).upper(),
        "few_letters": " ".join(
            f"{word} {number}"
            for number, word in enumerate(random_prose(rng, 60).split())
        ),
    }
    docs_df = documents(
        spark, list(enumerate([*text_by_rule.values(), random_prose(rng, 50)]))
    )
    document = measures.Document(F.col("text"), extract_words(F.col("text")))
    rejections_df = docs_df.orderBy("doc_id").select(
        *(rule.rejects(document).alias(rule.name) for rule in DEFAULT_RULES)
    )
    violations = [
        [name for name, is_rejected in row.asDict().items() if is_rejected]
        for row in rejections_df.collect()
    ]
    assert violations == [*([name] for name in text_by_rule), []]


def test_orders_cheap_selective_rules_first(spark):
    def slow_predicate(document):
        digests = F.transform(
            F.sequence(F.lit(1), F.lit(5000)),
            lambda n: F.md5(F.concat(document.text, n)),
        )
        return (F.array_max(digests) > "") & (F.length(document.text) % 2 == 0)

    rules = [
        Rule("slow", slow_predicate),
        Rule("idle", lambda doc: doc.text == "x"),
        Rule("quick", lambda doc: doc.text < "m"),
    ]
    rng = random.Random(3)
    estimates = estimate_rules(
        documents(spark, [(n, random_prose(rng, 5)) for n in range(600)]),
        rules,
        sample_size=300,
    )
    assert [estimate.rule.name for estimate in estimates] == ["quick", "slow", "idle"]
    assert 0.3 < estimates[1].rejected < 0.7 and estimates[2].rejected == 0


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = Rule(
        "trap",
        lambda doc: F.when(doc.text == "junk", F.raise_error("reached")).cast(
            "boolean"
        ),
    )
    rules = [Rule("junk", lambda doc: doc.text == "junk"), raising_rule]
    passes_rules = passes_cascade(rules, measures.Document(F.col("text"), F.array()))
    assert_same_rows(
        documents(spark, [(1, "junk"), (2, "fine")]).select("doc_id", passes_rules),
        [(1, False), (2, True)],
    )


def test_default_rules_agree_with_quality_labels(spark, medium_data):
    labelled_df = read_table(spark, medium_data).join(
        read_table(spark, medium_data, "labels"), "doc_id"
    )
    long_enough_df = labelled_df.where(F.size(extract_words(F.col("text"))) >= 50)
    filtered_df = drop_low_quality(labelled_df)
    counts_before, counts_after = (
        dict(df.groupBy("quality").count().collect())
        for df in (long_enough_df, filtered_df)
    )
    assert counts_after[1] >= 0.98 * counts_before[1]
    assert counts_after.get(0, 0) <= 0.1 * counts_before[0]
