"""Training example sampling and feature selection for a text classifier.

A few words can make a long text toxic, so its nearest neighbours over the full vocabulary only share its language
or topic. Vectors are therefore restricted to terms whose presence depends on the label. Based on Yang and
Pedersen, "A comparative study on feature selection in text categorization", 1997.

Insults in a minority language are rare among all toxic examples, but common among those not covered by the
majority language's insults. Terms are therefore selected in passes, each over the examples not yet covered.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.batches import expand_ranges, split_text_batches
from edgeloom.llm.expressions import index_range, let, extract_words
from edgeloom.llm.term_vectors import VECTOR_SCHEMA, SparseVectors, split_terms
from edgeloom.runtime.skew import skew_safe_join
from edgeloom.runtime.snapshots import Snapshot, materialize, scoped

NUM_FOLDS = 5
# Terms are selected for one model per held-out fold, plus a final model trained on all folds.
MODEL_IDS = range(NUM_FOLDS + 1)

# Minimum examples per term after the first pass. Otherwise every rare word of the last uncovered example would qualify.
MIN_TERM_SUPPORT = 2

# The empty stem, which matches every word. As the first term of every vector, it gives the word count for term density.
WILDCARD = "*"

# Number of hashes in a text's bottom-k MinHash signature, and number of words per shingle.
SKETCH_HASHES, SKETCH_WORDS = 8, 5

# Non-ASCII symbols and whitespace also separate words. In scripts written without spaces, each character is a word.
NON_ASCII_SEPARATOR_PATTERN = r"[^\pL\pN\pM\x00-\x7F]"
UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


@dataclass(frozen=True)
class TermSelectionConfig:
    """Settings for selecting the terms used as features.

    A term is a lowercase word, or a prefix of one with a length in ``stem_lengths``, followed by an asterisk.
    It is selected if its likelihood-ratio statistic against the labels reaches ``min_evidence`` (by default a
    false positive rate of 1 in 10,000) and it changes the odds of a label by a factor of at least ``min_odds_ratio``.
    Of those, the ``max_terms`` with the highest statistic are kept. Thresholds of 0 and 1 let every term qualify.

    Each of the ``passes`` after the first excludes the positive examples (label 1) that contain a selected positive
    term, and adds terms that predict the remaining ones. Selection stops early if a pass finds no such term.
    """

    stem_lengths: tuple[int, ...] = (5,)
    min_evidence: float = 15.1
    min_odds_ratio: float = 8.0
    max_terms: int = 200_000
    passes: int = 4


def sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` rows with ``doc_id``, ``text``, ``label``, a ``draw`` sort key and a ``fold``.

    Duplicates would count as independent evidence for every word they contain, so an example is dropped if earlier
    ones with the same label cover more than half of its MinHash signature. Order and fold depend only on the text.
    """
    doc_labels = labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = F.broadcast(
        doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    )
    unique_docs = (
        texts.join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    candidates = unique_docs.withColumns(
        {
            "draw": F.struct(F.xxhash64("text"), "label", "doc_id"),
            "sketch": _minhash_signature(),
        }
    )
    candidates = materialize(candidates, free_shuffles=True).frame

    hashes = candidates.select(
        "draw",
        F.explode(
            F.transform("sketch", lambda minhash: F.struct(minhash, "label"))
        ).alias("hash"),
    )
    with_first_draw = skew_safe_join(
        hashes, hashes.groupBy("hash").agg(F.min("draw").alias("first")), "hash"
    )
    retained_draws = (
        with_first_draw.groupBy("draw")
        .agg(F.expr("2 * count_if(draw = first) >= count(*) AS is_fresh"))
        .where("is_fresh")
    )
    deduplicated = candidates.join(
        F.broadcast(materialize(retained_draws).frame), "draw", "left_semi"
    )
    return deduplicated.select(
        "doc_id",
        "text",
        "label",
        "draw",
        F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS)).alias("fold"),
    )


@scoped
def choose_terms(
    examples: DataFrame, choice: TermSelectionConfig
) -> tuple[pa.Array, np.ndarray]:
    """Return the selected terms and a selection mask with one row per held-out fold, plus a last row for all folds."""
    # Both map a term to a bitmask with one bit per model. Positive terms are the selected terms that predict label 1.
    selected_terms = {WILDCARD: -1}
    positive_terms = {}
    negatives = _compute_term_support(examples.where("label = 0"), choice, {})
    for pass_index in range(choice.passes):
        positives = _compute_term_support(
            examples.where("label = 1"), choice, positive_terms
        )
        previous_positive_terms = dict(positive_terms)
        for term, model_mask, positive_mask in _select_discriminative_terms(
            negatives, positives, choice, pass_index == 0
        ).collect():
            if term in selected_terms or len(selected_terms) <= choice.max_terms:
                selected_terms[term] = selected_terms.get(term, 0) | model_mask
                if positive_mask:
                    positive_terms[term] = positive_terms.get(term, 0) | positive_mask
        if positive_terms == previous_positive_terms:
            break
    return (
        pa.array(list(selected_terms)),
        np.array([*selected_terms.values()]) >> np.array(MODEL_IDS)[:, None] & 1 > 0,
    )


def with_term_counts(
    df: DataFrame, terms: Broadcast, choice: TermSelectionConfig
) -> DataFrame:
    """Replace the ``text`` column with a count vector over the broadcast ``terms``."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            vectors, _ = _count_terms(batch["text"], choice.stem_lengths, terms.value)
            passthrough = batch.drop_columns("text")
            yield pa.record_batch(
                dict(zip(passthrough.schema.names, passthrough.columns))
                | vectors.columns()
            )

    passthrough_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in df.drop("text").dtypes
    )
    return df.mapInArrow(vectorize, f"{passthrough_schema}, {VECTOR_SCHEMA}")


def _minhash_signature() -> Column:
    def select_min_hashes(words: Column) -> Column:
        shingle_starts = index_range(
            F.greatest(F.size(words) - SKETCH_WORDS + 1, F.lit(1))
        )
        hashes = F.transform(
            shingle_starts,
            lambda start: F.xxhash64(F.slice(words, start + 1, SKETCH_WORDS)),
        )
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SKETCH_HASHES)

    return let(extract_words(F.col("text")), select_min_hashes)


def _compute_term_support(
    examples: DataFrame, choice: TermSelectionConfig, signs: dict[str, int]
) -> Snapshot:
    """Compute document frequency per ``term`` and model over examples not covered by ``signs``, with totals as metrics."""
    names = [f"n_{model}" for model in MODEL_IDS]
    positive_lookup = pa.array(list(signs), pa.string()), np.array([*signs.values(), 0])
    count_support = partial(
        _count_batch_term_support,
        stem_lengths=choice.stem_lengths,
        signs=positive_lookup,
        names=names,
    )
    schema = "term string, " + ", ".join(f"{name} long" for name in names)
    partial_counts = examples.select("text", "fold").mapInArrow(count_support, schema)
    totals = (
        F.expr(f"nvl(max(IF(term IS NULL, {name}, 0)), 0) AS {name}") for name in names
    )
    return materialize(
        partial_counts.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in names)
        ),
        *totals,
    )


def _select_discriminative_terms(
    negatives: Snapshot,
    positives: Snapshot,
    choice: TermSelectionConfig,
    is_first_pass: bool,
) -> DataFrame:
    """Return qualifying terms, best first, with bitmasks of the ``models`` that select each and those where it is positive."""

    def build_contingency_table(model: int) -> Column:
        """Return the number of examples of each label with and without the term."""
        fields = []
        for label, support in enumerate((negatives, positives)):
            doc_freq = F.expr(f"double(nvl(label_{label}.n_{model}, 0))")
            fields += [
                doc_freq.alias(f"has_{label}"),
                (support.metrics[f"n_{model}"] - doc_freq).alias(f"lacks_{label}"),
            ]
        return F.struct(F.lit(1 << model).alias("model"), *fields)

    joined = negatives.frame.alias("label_0").join(
        positives.frame.alias("label_1"), "term", "full"
    )
    tables = joined.where("term IS NOT NULL").select(
        "term", F.inline(F.array(*map(build_contingency_table, MODEL_IDS)))
    )
    odds_ratio = F.expr(
        "(has_1 + 0.5) * (lacks_0 + 0.5) / (has_0 + 0.5) / (lacks_1 + 0.5)"
    )
    is_positive = (odds_ratio > 1) & (
        F.col("has_1") >= (1 if is_first_pass else MIN_TERM_SUPPORT)
    )
    candidates = tables.where(
        (F.greatest(odds_ratio, 1 / odds_ratio) >= choice.min_odds_ratio)
        & (is_positive | is_first_pass)
    )
    significant = candidates.withColumn("evidence", _likelihood_ratio()).where(
        F.col("evidence") >= choice.min_evidence
    )
    model_masks = F.bit_or("model").alias("models"), F.bit_or(
        F.when(is_positive, F.col("model"))
    ).alias("sign_models")
    scored = significant.groupBy("term").agg(
        *model_masks, F.max("evidence").alias("most")
    )
    return scored.orderBy(F.desc("most"), "term").limit(choice.max_terms).drop("most")


def _likelihood_ratio() -> Column:
    """Compute the G statistic of a 2x2 contingency table. See Dunning, "Accurate methods for the statistics of surprise"."""

    def sum_xlogx(*counts: str) -> Column:
        return sum(F.expr(f"({count}) * ln(greatest({count}, 1))") for count in counts)

    cells = "has_0", "has_1", "lacks_0", "lacks_1"
    marginals = (
        "has_0 + has_1",
        "lacks_0 + lacks_1",
        "has_0 + lacks_0",
        "has_1 + lacks_1",
    )
    return F.greatest(
        2 * (sum_xlogx(*cells, " + ".join(cells)) - sum_xlogx(*marginals)), F.lit(0.0)
    )


def _count_batch_term_support(
    batches: Iterator[pa.RecordBatch],
    stem_lengths: tuple[int, ...],
    signs: tuple[pa.Array, np.ndarray],
    names: list[str],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's document frequencies over every model's eligible examples. The null term holds the totals."""
    positive_terms, positive_masks = signs
    for batch in split_text_batches(batches):
        vectors, terms = _count_terms(batch["text"], stem_lengths)
        term_masks = positive_masks[
            pc.index_in(terms, value_set=positive_terms).fill_null(-1).to_numpy()
        ]
        rows, exclusion_masks = vectors.rows, 1 << batch["fold"].to_numpy()
        np.bitwise_or.at(exclusion_masks, rows, term_masks[vectors.terms])
        doc_freqs = []
        for is_eligible in (exclusion_masks >> model & 1 == 0 for model in MODEL_IDS):
            doc_freqs.append(
                np.append(
                    np.bincount(vectors.terms[is_eligible[rows]], minlength=len(terms)),
                    is_eligible.sum(),
                )
            )
        support_batch = pa.record_batch(
            [pa.concat_arrays([terms, pa.nulls(1, terms.type)]), *doc_freqs],
            ["term", *names],
        )
        yield support_batch.filter(np.any(doc_freqs, axis=0))


def _count_terms(
    texts: pa.Array, stem_lengths: tuple[int, ...], vocabulary: pa.Array | None = None
) -> tuple[SparseVectors, pa.Array]:
    """Return the texts' term count vectors and the ``vocabulary``, which defaults to all terms in the texts."""
    normalized = pc.replace_substring_regex(
        pc.replace_substring_regex(texts, NON_ASCII_SEPARATOR_PATTERN, " "),
        UNSPACED_SCRIPT_PATTERN,
        r" \0 ",
    )
    words, rows = split_terms(normalized)
    encoded = words.dictionary_encode()
    distinct_words = pc.utf8_lower(encoded.dictionary)
    forms = [distinct_words]
    lengths = pc.utf8_length(distinct_words)
    for length in {0, *stem_lengths}:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(distinct_words, 0, length), "*", ""
        )
        forms.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
    if vocabulary is None:
        vocabulary = pc.unique(pa.chunked_array(forms)).drop_null()
    term_ids = (
        pc.index_in(pa.concat_arrays(forms), value_set=vocabulary)
        .fill_null(-1)
        .to_numpy()
    )

    # Build a short term list once per distinct word, then expand it for every occurrence of that word.
    term_ids_by_word = term_ids.reshape(len(forms), -1).T
    word_terms = SparseVectors.counted(
        len(distinct_words),
        np.arange(term_ids_by_word.size) // len(forms),
        term_ids_by_word.ravel(),
    )
    word_ids = encoded.indices.to_numpy()
    occurrences, entries = expand_ranges(
        word_terms.bounds[word_ids], word_terms.bounds[word_ids + 1]
    )
    return (
        SparseVectors.counted(len(texts), rows[occurrences], word_terms.terms[entries]),
        vocabulary,
    )
