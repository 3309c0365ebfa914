"""Toxicity scoring with a k-nearest-neighbour classifier over labelled examples.

Texts are represented as TF-IDF vectors over the terms that discriminate between labels (:mod:`examples`), with
document frequencies from the whole corpus. An index of the examples (:mod:`block_max`) is broadcast, so the corpus
is never shuffled. Neighbour votes are calibrated into probabilities with Platt scaling, fitted on out-of-fold
predictions whose examples are held out from both voting and term selection.

The fitted :class:`ToxicityModel` can be saved to score later batches and streams consistently.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.graph import require_columns
from edgeloom.llm.batches import WorkerSingleton, lengths_to_offsets
from edgeloom.llm.block_max import BlockMaxIndex
from edgeloom.llm.documents import Corpus, valid_utf8_text
from edgeloom.llm.examples import (
    NUM_FOLDS,
    TermSelectionConfig,
    choose_terms,
    sample_examples,
    with_term_counts,
)
from edgeloom.llm.expressions import let, record, extract_words
from edgeloom.llm.term_vectors import SparseVectors, compute_document_frequencies
from edgeloom.runtime.snapshots import materialize, scoped
from edgeloom.sources.versioned_store import VersionedStore

EVIDENCE_TYPE = (
    "array<struct<doc_id: long, n_examples: long, toxic_share: double, cosine: double>>"
)
SCORE_SCHEMA = f"score double, evidence {EVIDENCE_TYPE}, terms array<string>"
SETTINGS_SCHEMA = (
    "slope double, intercept double, neighbours int, stem_lengths array<int>"
)

NEIGHBOURS = 15
MAX_EXAMPLES = 20_000
MAX_POSTINGS = 4_000_000

# Weight of the class prior, expressed as a number of neighbours at distance 0.
PRIOR_VOTES = 1.0
# L2 penalty that pulls the calibration towards the identity; it only matters when there are few examples.
CALIBRATION_PENALTY = 0.1
MAX_REPORTED_TERMS = 5


@scoped
def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    neighbours: int = NEIGHBOURS,
    choice: TermSelectionConfig = TermSelectionConfig(),
    max_examples: int = MAX_EXAMPLES,
    max_postings: int = MAX_POSTINGS,
    passage_words: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, toxicity probability (``score``) and supporting evidence.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). Each of a text's ``neighbours`` nearest examples
    votes for its label, weighted by squared cosine similarity. Examples with identical vectors vote as one group,
    so tie-breaking among them cannot affect the result. ``evidence`` lists these groups, nearest first, each with
    a representative ``doc_id``, ``n_examples``, ``toxic_share`` and ``cosine``. ``terms`` holds the text's five
    highest-weighted selected terms. Scores depend only on the text, so an example is among its own neighbours.

    A single toxic paragraph is diluted in a long document. If ``passage_words`` is set, the output instead has one
    row per passage of that many words, with its zero-based ``first_word`` offset. Passages overlap by half and
    cover the whole text, and a text with no words yields one passage. The fitted model is the same either way.

    Two limits bound the training set, and therefore the data collected and broadcast: at most ``max_examples``
    labelled documents are sampled pseudo-randomly, then truncated to ``max_postings`` selected terms in total.

    A text with no words, such as a null or empty one, has no evidence and is scored from the class prior alone.
    Long texts are not truncated. Null labels are ignored, and an id with conflicting labels is treated as toxic.
    With no examples, every score is 0.25. Every row is scored regardless of its id, other columns are dropped,
    and empty input produces empty output.
    """
    passages = _get_texts_to_score(documents, passage_words)
    model, vectors = _fit_model(
        documents, labels, neighbours, choice, max_examples, max_postings
    )
    return model.score_counts(model.count_terms(passages) if passage_words else vectors)


@scoped
def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    neighbours: int = NEIGHBOURS,
    choice: TermSelectionConfig = TermSelectionConfig(),
    max_examples: int = MAX_EXAMPLES,
    max_postings: int = MAX_POSTINGS,
) -> "ToxicityModel":
    """Fit and return the model that :func:`score_toxicity` would use, with the same rules and limits."""
    model, _ = _fit_model(
        documents, labels, neighbours, choice, max_examples, max_postings
    )
    return model


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A fitted k-nearest-neighbour toxicity model.

    Holds the vocabulary (``terms``), corpus-wide IDF weights (``rarities``), labelled examples (``voters``) and
    Platt coefficients (``scaling``). Its size depends on the training limits, not the corpus size. It does not
    store the text of any example.
    """

    KIND: ClassVar[str] = "toxicity model"
    terms: pa.Array
    rarities: np.ndarray
    voters: pa.Table
    scaling: np.ndarray
    neighbours: int
    stem_lengths: tuple[int, ...]

    def score(
        self, documents: DataFrame, passage_words: int | None = None
    ) -> DataFrame:
        """Score a batch or streaming DataFrame, with the same output and edge cases as :func:`score_toxicity`.

        Scans the input once, without shuffling or materializing it. Each text gets the score it had or would
        have had in the training corpus, regardless of the other input rows.
        """
        return self.score_counts(
            self.count_terms(_get_texts_to_score(documents, passage_words))
        )

    def count_terms(self, texts: DataFrame) -> DataFrame:
        """Replace the ``text`` column with term counts over the model's vocabulary."""
        broadcast_terms = texts.sparkSession.sparkContext.broadcast(self.terms)
        return with_term_counts(
            texts, broadcast_terms, TermSelectionConfig(self.stem_lengths)
        )

    def score_counts(self, vectors: DataFrame) -> DataFrame:
        """Replace the term count columns with ``score``, ``evidence`` and ``terms``."""
        spark = vectors.sparkSession
        knn = WorkerSingleton(
            spark, KnnClassifier, self.voters, self.rarities, self.neighbours
        )
        score = partial(
            _score_batches,
            jury=knn,
            scaling=self.scaling,
            terms=spark.sparkContext.broadcast(self.terms),
        )
        return vectors.mapInArrow(
            score,
            f"{vectors.drop('terms', 'counts').schema.toNullable().toDDL()}, {SCORE_SCHEMA}",
        )

    def save(self, spark: SparkSession, location: str) -> int:
        """Save the model as a new version of Parquet tables under ``location`` and return the version number."""

        def to_indexed_df(table: pa.Table) -> DataFrame:
            return spark.createDataFrame(
                table.append_column("place", pa.array(np.arange(len(table))))
            )

        settings = (*self.scaling.tolist(), self.neighbours, list(self.stem_lengths))
        tables = {
            "terms": to_indexed_df(
                pa.table({"term": self.terms, "rarity": self.rarities})
            ),
            "voters": to_indexed_df(self.voters),
            "settings": spark.createDataFrame([settings], SETTINGS_SCHEMA).coalesce(1),
        }
        return VersionedStore(spark, location, self.KIND).publish(tables)

    @classmethod
    def load(
        cls, spark: SparkSession, location: str, version: int | None = None
    ) -> Self:
        """Load the model from ``location``, defaulting to the latest version."""
        tables = VersionedStore(spark, location, cls.KIND).load(version)
        terms, examples = (
            tables[name].toArrow().sort_by("place").drop_columns("place")
            for name in ("terms", "voters")
        )
        *scaling, neighbours, stem_lengths = tables["settings"].first()
        vocabulary = terms["term"].combine_chunks(), terms["rarity"].to_numpy()
        return cls(
            *vocabulary, examples, np.array(scaling), neighbours, tuple(stem_lengths)
        )


class KnnClassifier:
    """Weighted k-NN classifier over examples (``doc_id``, ``label`` and term counts). Ignores terms with IDF 0."""

    def __init__(self, examples: pa.Table, idf: np.ndarray, k: int):
        self._rarities, self._seats = idf, k
        vectors = self.weigh(SparseVectors.read(examples))
        labels = examples["label"].to_numpy()
        unique_rows, group_ids = vectors.distinct()
        self._index = BlockMaxIndex(vectors.take(unique_rows))
        self._ids = examples["doc_id"].to_numpy()[unique_rows]
        self._sizes = np.bincount(group_ids)
        self._toxic_shares = np.bincount(group_ids, labels) / self._sizes
        self._prior = (labels.sum() + 0.5) / (len(labels) + 2)

    def weigh(self, counts: SparseVectors) -> SparseVectors:
        """Convert term counts to L2-normalized TF-IDF vectors, using sublinear term frequency ``1 + log(count)``."""
        weights = (1 + np.log(counts.values)) * self._rarities[counts.terms]
        nonzero = np.flatnonzero(weights)
        norms = np.sqrt(np.bincount(counts.rows, weights**2))[counts.rows[nonzero]]
        return SparseVectors(
            np.searchsorted(nonzero, counts.bounds),
            counts.terms[nonzero],
            weights[nonzero] / norms,
        )

    def vote(self, vectors: SparseVectors) -> tuple[np.ndarray, pa.Array]:
        """Return the uncalibrated toxicity log odds and the contributing neighbours for each TF-IDF vector."""
        unique_rows, inverse = vectors.distinct()
        nearest, cosines = self._index.nearest(vectors.take(unique_rows), self._seats)
        # Missing neighbours have index -1, which selects the empty sentinel group appended here.
        sizes = np.append(self._sizes, 0)[nearest]
        shares = np.append(self._toxic_shares, 0)[nearest]
        vote_counts = np.diff(
            np.minimum(np.cumsum(sizes, axis=1), self._seats), prepend=0
        )
        toxic_weight = (vote_counts * cosines**2 * shares).sum(
            axis=1
        ) + PRIOR_VOTES * self._prior
        clean_weight = (vote_counts * cosines**2 * (1 - shares)).sum(
            axis=1
        ) + PRIOR_VOTES * (1 - self._prior)

        has_votes = vote_counts > 0
        fields = (
            self._ids[nearest[has_votes]],
            sizes[has_votes],
            shares[has_votes],
            np.minimum(cosines[has_votes], 1),
        )
        evidence = pa.StructArray.from_arrays(
            fields, ["doc_id", "n_examples", "toxic_share", "cosine"]
        )
        return np.log(toxic_weight / clean_weight)[inverse], _lists(
            has_votes.sum(axis=1), evidence
        ).take(inverse)


def _fit_model(
    documents: DataFrame,
    labels: DataFrame,
    neighbours: int,
    choice: TermSelectionConfig,
    max_examples: int,
    max_postings: int,
) -> tuple[ToxicityModel, DataFrame]:
    """Fit the model and return it with the materialized corpus term counts used to compute its IDF weights."""
    require_columns(labels, "labels", "doc_id", "toxic")
    if neighbours < 1:
        raise ValueError("At least one neighbour must vote")
    spark = documents.sparkSession
    texts = _get_texts_to_score(documents)
    examples = sample_examples(
        texts, labels.selectExpr("doc_id", "int(boolean(toxic)) AS label"), max_examples
    )
    terms, is_selected = choose_terms(examples, choice)
    broadcast_terms = spark.sparkContext.broadcast(terms)

    vectors = materialize(with_term_counts(texts, broadcast_terms, choice)).frame
    idf = (
        np.log(
            (vectors.count() + 1)
            / (compute_document_frequencies(vectors, len(terms)) + 1)
        )
        + 1
    )
    index_examples = _collect_index_examples(
        with_term_counts(examples, broadcast_terms, choice), max_postings
    )

    broadcast_examples = spark.sparkContext.broadcast(
        (index_examples, idf * is_selected)
    )
    predict = partial(
        _predict_out_of_fold, voters=broadcast_examples, neighbours=neighbours
    )
    predictions = spark.range(NUM_FOLDS, numPartitions=NUM_FOLDS).mapInArrow(
        predict, "label int, log_odds double"
    )
    scaling = _fit_platt_scaling(predictions.toArrow())
    return (
        ToxicityModel(
            terms,
            idf * is_selected[NUM_FOLDS],
            index_examples,
            scaling,
            neighbours,
            choice.stem_lengths,
        ),
        vectors,
    )


def _get_texts_to_score(
    documents: DataFrame, passage_words: int | None = None
) -> DataFrame:
    """Return ``doc_id`` and ``text`` for each document, or for each passage along with its ``first_word`` offset."""
    if passage_words is not None and passage_words < 2:
        raise ValueError("A passage needs at least two words")
    texts = Corpus(documents).rows.select(
        F.col("doc_id").cast("long"), valid_utf8_text()
    )
    return (
        texts.select("doc_id", F.inline(_split_into_passages(passage_words)))
        if passage_words
        else texts
    )


def _split_into_passages(window_size: int) -> Column:
    """Split the text into overlapping (``first_word``, ``text``) windows, stopping once one reaches the end."""
    stride = window_size // 2

    def build_windows(words: Column) -> Column:
        starts = F.sequence(
            F.lit(0),
            F.greatest(F.size(words) - window_size + stride - 1, F.lit(0)),
            F.lit(stride),
        )
        return F.transform(
            starts,
            lambda start: record(
                first_word=start,
                text=F.array_join(F.slice(words, start + 1, window_size), " "),
            ),
        )

    return let(extract_words(F.col("text")), build_windows)


def _collect_index_examples(examples: DataFrame, max_postings: int) -> pa.Table:
    """Collect the first examples that fit within ``max_postings``, checking sizes before collecting any vectors."""
    sorted_examples = materialize(examples).frame.orderBy("draw")
    sizes = sorted_examples.select(F.size("terms")).toArrow()[0].to_numpy()
    return (
        sorted_examples.limit(int(np.count_nonzero(np.cumsum(sizes) <= max_postings)))
        .drop("draw")
        .toArrow()
    )


def _predict_out_of_fold(
    batches: Iterator[pa.RecordBatch], voters: Broadcast, neighbours: int
) -> Iterator[pa.RecordBatch]:
    """Predict log odds for each given fold, using only the examples and selected terms of the other folds."""
    examples, idf_by_fold = voters.value
    for fold in (fold_id for batch in batches for fold_id in batch["id"].to_pylist()):
        is_held_out = examples["fold"].to_numpy() == fold
        knn = KnnClassifier(
            examples.filter(~is_held_out), idf_by_fold[fold], neighbours
        )
        held_out = examples.filter(is_held_out)
        log_odds, _ = knn.vote(knn.weigh(SparseVectors.read(held_out)))
        yield pa.record_batch(
            {"label": held_out["label"].to_numpy(), "log_odds": log_odds}
        )


def _fit_platt_scaling(predictions: pa.Table) -> np.ndarray:
    """Fit the slope and intercept that calibrate the predicted log odds, using Platt's smoothed targets."""
    labels = predictions["label"].to_numpy()
    num_toxic = labels.sum()
    num_clean = len(labels) - labels.sum()
    targets = np.where(labels, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2))
    features = np.column_stack(
        [predictions["log_odds"].to_numpy(), np.ones(len(labels))]
    )
    scaling = identity = np.array([1.0, 0.0])

    def loss(params: np.ndarray) -> float:
        logits = features @ params
        penalty = CALIBRATION_PENALTY / 2 * ((params - identity) ** 2).sum()
        return (np.logaddexp(0, logits) - targets * logits).sum() + penalty

    # Newton's method with a line search. The slope stays positive so that more toxic votes never lower the score.
    while True:
        scores = _sigmoid(features @ scaling)
        gradient = features.T @ (scores - targets) + CALIBRATION_PENALTY * (
            scaling - identity
        )
        step = np.linalg.solve(
            (features.T * scores * (1 - scores)) @ features
            + CALIBRATION_PENALTY * np.eye(2),
            gradient,
        )
        candidates = [scaling - step / 2**halvings for halvings in range(12)]
        best = min(
            (candidate for candidate in candidates if candidate[0] > 0),
            key=loss,
            default=scaling,
        )
        if loss(best) > loss(scaling) - 1e-9:
            return scaling
        scaling = best


def _score_batches(
    batches: Iterator[pa.RecordBatch],
    jury: WorkerSingleton,
    scaling: np.ndarray,
    terms: Broadcast,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = jury.get().weigh(SparseVectors.read(batch))
        log_odds, evidence = jury.get().vote(vectors)
        # Term 0 is the total word count, which does not help explain a score.
        reportable = vectors.restricted(np.arange(1, len(terms.value)))
        ranked_terms = (
            reportable.terms[np.lexsort((-reportable.values, reportable.rows))] + 1
        )
        top_terms = ranked_terms[
            np.arange(len(ranked_terms)) - reportable.bounds[reportable.rows]
            < MAX_REPORTED_TERMS
        ]
        yield pa.record_batch(
            {
                **{
                    key: batch[key]
                    for key in batch.drop_columns(["terms", "counts"]).schema.names
                },
                "score": _sigmoid(scaling[0] * log_odds + scaling[1]),
                "evidence": evidence,
                "terms": _lists(
                    np.minimum(np.diff(reportable.bounds), MAX_REPORTED_TERMS),
                    terms.value.take(top_terms),
                ),
            }
        )


def _lists(sizes: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(lengths_to_offsets(sizes).astype(np.int32), values)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
