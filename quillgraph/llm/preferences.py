"""A quality classifier trained on pairwise document preferences (Bradley and Terry, 1952).

A document's *strength* is a weighted sum of its text features, and the probability that one document is preferred
to another is the logistic function of their strength difference. The weights minimise the pairwise logistic loss.
Pairs only determine relative order, so the decision threshold is a quantile over the whole corpus.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgraph.llm.batches import Columns, TextBatch, map_batches, map_texts
from quillgraph.llm.text_features import FEATURES, extract_text_features
from quillgraph.operators.joins import broadcast_if_small, lookup
from quillgraph.plans.workspace import release, stash

log = logging.getLogger(__name__)

MAX_PAIRS = 20_000
PAIRS_PER_TASK = 5_000
# Minority-class documents paired with each sampled majority-class document, subject to the pair limit.
OPPONENTS_PER_DOC = 4
L2_PENALTY = 1e-4
# Training stops once a step is predicted to lower the mean loss by less than this.
CONVERGENCE_TOLERANCE = 1e-7
# Bucket width of the strength histogram, in log odds.
BUCKET_WIDTH = 2**-8

PAIR_ID_COLUMNS = ("first_id", "second_id")


class QualityModel(NamedTuple):
    """Feature ``weights`` and the strength ``threshold`` at or above which a document is classified as good.

    Once fitted, the model scores documents from their text alone. Scoring needs no shuffle and supports streaming.
    """

    weights: np.ndarray
    threshold: float

    @classmethod
    def from_labels(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        drop_share: float | None = None,
        max_pairs: int = MAX_PAIRS,
    ) -> QualityModel:
        """Fit the model that ``classify_quality`` would use for these documents."""
        model, strengths = _fit_quality_model(docs, labels, drop_share, max_pairs)
        release(strengths)
        return model

    @classmethod
    def from_preferences(
        cls,
        docs: DataFrame,
        preferences: DataFrame,
        drop_share: float,
        max_pairs: int = MAX_PAIRS,
    ) -> QualityModel:
        """Fit a model with ``fit_preferences`` that rejects ``drop_share`` of the documents (none if there are no pairs)."""
        _validate_drop_share(drop_share)
        weights = fit_preferences(docs, preferences, max_pairs)
        unlabelled = rank_documents(docs, weights).withColumn(
            "quality", F.lit(None).cast("int")
        )
        return cls(
            weights,
            (
                StrengthHistogram(unlabelled).quantile(drop_share)
                if weights.any()
                else 0.0
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written to ``path`` by ``save``."""
        weights, threshold = spark.read.parquet(path).select(*cls._fields).first()
        if len(weights) != FEATURES:
            raise ValueError(
                f"The model at {path} has {len(weights)} features instead of {FEATURES}."
            )
        return cls(np.array(weights), threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet to a new directory."""
        table = pa.table({"weights": [self.weights], "threshold": [self.threshold]})
        spark.createDataFrame(table).write.parquet(path)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score documents, returning the same columns as ``classify_quality``."""
        return _with_predictions(rank_documents(docs, self.weights), self.threshold)

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Filter to rows scoring at least 0.5, preserving duplicates and all columns regardless of name."""
        aliases = [
            name if name == "text" else f"column_{index}"
            for index, name in enumerate(docs.columns)
        ]
        scored = _with_predictions(
            rank_documents(docs.toDF(*aliases), self.weights, aliases), self.threshold
        )
        return scored.where("predicted = 1").select(aliases).toDF(*docs.columns)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    drop_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``strength``, ``score`` in [0, 1] and ``predicted`` (1 if score >= 0.5).

    ``labels`` maps a subset of ``doc_id`` values to a ``quality`` of 1 or 0. Training uses at most ``max_pairs``
    pairs; every other step uses all rows. Strength depends only on the full text. A score of 0.5 corresponds to the
    ``drop_share`` quantile of all strengths, by default the low-quality fraction of the corpus estimated from all labels.

    Null text is scored as an empty string. Identical texts get the same score, and documents tied at the quantile
    are all kept. Duplicate rows and null ids are each scored, and empty input gives empty output. Labels that are
    null, conflicting or unmatched are ignored; unless both classes are present, every document scores 0.5.
    Other columns are ignored regardless of name.
    """
    model, strengths = _fit_quality_model(docs, labels, drop_share, max_pairs)
    return _with_predictions(strengths, model.threshold)


def sample_preference_pairs(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Sample up to ``max_pairs`` pairs of a ``winner`` (quality 1) and a ``loser`` (quality 0) by id hash."""
    sorted_labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id")
    class_ids = [
        [
            row.doc_id
            for row in sorted_labels.where(f"quality = {label}").take(max_pairs)
        ]
        for label in (1, 0)
    ]
    num_pairs = (
        min(max_pairs, OPPONENTS_PER_DOC * max(map(len, class_ids)))
        if all(class_ids)
        else 0
    )
    rng = np.random.default_rng(0)
    winners, losers = (
        rng.permutation(np.resize(np.array(ids, np.int64), num_pairs))
        for ids in class_ids
    )
    return labels.sparkSession.createDataFrame(
        pa.table({"winner": winners, "loser": losers})
    )


def fit_preferences(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> np.ndarray:
    """Fit feature weights on up to ``max_pairs`` distinct pairs of ``winner`` and ``loser`` ids.

    Each row is one vote, so a 9-to-1 split trains towards odds of 9:1. Pairs are sampled by hash and keep all their
    votes in both directions. Self-pairs and pairs with a null or unknown id are ignored. If an id has several texts,
    only one is used. The optimiser is Newton's method, with tasks summing the loss and its derivatives over the
    feature differences.
    """
    pairs = stash(
        _aggregate_votes(preferences)
        .orderBy(F.xxhash64(*PAIR_ID_COLUMNS), *PAIR_ID_COLUMNS)
        .limit(max_pairs)
    )
    ids = pairs.select(F.explode(F.array(*PAIR_ID_COLUMNS)).alias("doc_id")).distinct()
    examples = docs.select("doc_id", "text").join(
        broadcast_if_small(ids, 2 * max_pairs), "doc_id", "left_semi"
    )
    featurized = map_texts(examples, _serialize_features, "features binary")
    features = stash(
        featurized.groupBy("doc_id").agg(F.min("features").alias("features"))
    )
    training_pairs = pairs
    for id_column in PAIR_ID_COLUMNS:
        training_pairs = lookup(
            training_pairs,
            features.toDF(id_column, f"{id_column}_features").hint("merge"),
            id_column,
            "inner",
        ).drop(id_column)
    num_partitions = math.ceil(max_pairs / PAIRS_PER_TASK)
    training_pairs = stash(training_pairs.repartition(num_partitions))
    release(pairs, features)
    weights = _minimize_loss(training_pairs.coalesce(num_partitions))
    release(training_pairs)
    # Round away floating-point noise caused by the summation order.
    return weights.round(6)


def rank_documents(
    docs: DataFrame, weights: np.ndarray, keep_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each document's ``keep_columns`` and the ``strength`` of its full text, without a shuffle."""
    return map_texts(
        docs,
        lambda texts: [(extract_text_features(texts) * weights).sum(axis=1)],
        "strength double",
        keep_columns,
    )


class StrengthHistogram:
    """Histogram of ``strength`` for all documents and for those with a ``quality`` label.

    Features are bounded and weights are regularised, so the number of buckets is bounded for any corpus.
    """

    def __init__(self, strengths: DataFrame):
        bucket_counts = strengths.groupBy(
            F.floor(F.col("strength") / BUCKET_WIDTH)
        ).agg(F.count("*"), F.count("quality"), F.count_if(F.col("quality") == 0))
        self._buckets, self._documents, self._labelled, self._bad = np.array(
            sorted(bucket_counts.collect())
        ).T

    def quantile(self, fraction: float) -> float:
        """Return the strength below which ``fraction`` of all documents fall, or as many as ties allow."""
        return (
            self._cut(self._documents, round(fraction * self._documents.sum()))
            * BUCKET_WIDTH
        )

    def bad_share(self) -> float:
        """Estimate the low-quality fraction of the corpus.

        The cutoff is the quantile of labelled strengths at the negative label rate. It is then applied to all
        documents, so the labels need not be a uniform sample of the corpus.
        """
        is_below = self._buckets < self._cut(self._labelled, self._bad.sum())
        return self._documents[is_below].sum() / self._documents.sum()

    def _cut(self, counts: np.ndarray, num_below: int) -> float:
        """Return the midpoint of the gap between the buckets holding the lowest ``num_below`` items and the rest."""
        nonempty_buckets = self._buckets[counts > 0]
        index = np.searchsorted(counts[counts > 0].cumsum(), num_below, "right")
        padded = np.concatenate(
            [[nonempty_buckets[0] - 1], nonempty_buckets, [nonempty_buckets[-1] + 1]]
        )
        return float(padded[index] + 1 + padded[index + 1]) / 2


def _fit_quality_model(
    docs: DataFrame, labels: DataFrame, drop_share: float | None, max_pairs: int
) -> tuple[QualityModel, DataFrame]:
    """Fit the model and return it with the stashed document strengths used to choose its threshold."""
    if drop_share is not None:
        _validate_drop_share(drop_share)
    labels_by_doc = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(
        "doc_id"
    )
    consistent_labels = labels_by_doc.agg(F.avg("quality").alias("quality")).where(
        "quality IN (0, 1)"
    )
    matched_labels = stash(
        consistent_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    weights = fit_preferences(
        docs, sample_preference_pairs(matched_labels, max_pairs), max_pairs
    )
    strengths = stash(rank_documents(docs, weights))
    threshold = 0.0
    if weights.any():
        histogram = StrengthHistogram(lookup(strengths, matched_labels, "doc_id"))
        threshold = histogram.quantile(
            histogram.bad_share() if drop_share is None else drop_share
        )
    release(matched_labels)
    return QualityModel(weights, threshold), strengths


def _validate_drop_share(drop_share: float) -> None:
    if not 0 <= drop_share <= 1:
        raise ValueError("drop_share must lie between 0 and 1.")


def _with_predictions(strengths: DataFrame, threshold: float) -> DataFrame:
    score = (1 + F.tanh((F.col("strength") - threshold) / 2)) / 2
    return strengths.withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )


def _aggregate_votes(preferences: DataFrame) -> DataFrame:
    """Count the total ``votes`` and the smaller id's ``wins`` for each unordered document pair."""
    return (
        preferences.where("winner != loser")
        .groupBy(F.least("winner", "loser"), F.greatest("winner", "loser"))
        .agg(F.count("*"), F.expr("count_if(winner < loser)"))
        .toDF(*PAIR_ID_COLUMNS, "votes", "wins")
    )


def _serialize_features(texts: TextBatch) -> Columns:
    return [[row.tobytes() for row in extract_text_features(texts).astype("<f2")]]


def _minimize_loss(pairs: DataFrame) -> np.ndarray:
    weights = np.zeros(FEATURES)
    step = np.zeros(FEATURES)
    best_loss = math.inf
    while True:
        loss, gradient, hessian = _compute_loss_and_derivatives(pairs, weights - step)
        if loss > best_loss + CONVERGENCE_TOLERANCE:
            step /= 2
            continue
        weights = weights - step
        step = np.linalg.solve(hessian, gradient)
        best_loss = loss
        if gradient @ step < CONVERGENCE_TOLERANCE:
            log.info("fitted the preferences with a mean loss of %.4f", loss)
            return weights - step


def _compute_loss_and_derivatives(
    pairs: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the L2-regularised mean logistic loss at ``weights``, with its gradient and Hessian."""

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = 0
        for batch in batches:
            first_features, second_features = (
                np.frombuffer(
                    b"".join(batch[f"{id_column}_features"].to_pylist()), "<f2"
                )
                for id_column in PAIR_ID_COLUMNS
            )
            differences = (first_features.astype(float) - second_features).reshape(
                -1, FEATURES
            )
            votes = batch["votes"].to_numpy()
            wins = batch["wins"].to_numpy()
            logits = differences @ weights
            loss = wins @ np.logaddexp(0, -logits) + (votes - wins) @ np.logaddexp(
                0, logits
            )
            probabilities = (1 + np.tanh(logits / 2)) / 2
            gradient = (votes * probabilities - wins) @ differences
            weighted_diffs = (
                differences
                * np.sqrt(votes * probabilities * (1 - probabilities))[:, None]
            )
            sums += np.concatenate(
                [
                    [votes.sum(), loss],
                    gradient,
                    (weighted_diffs.T @ weighted_diffs).ravel(),
                ]
            )
        if np.any(sums):
            yield [[sums.tobytes()]]

    partial_sums = [
        np.frombuffer(row.sums)
        for row in map_batches(pairs, aggregate_partition, "sums binary").collect()
    ]
    sums = sum(partial_sums, np.zeros(2 + FEATURES + FEATURES**2))
    (loss,), gradient, hessian = np.split(sums[1:] / max(sums[0], 1), [1, 1 + FEATURES])
    return (
        loss + L2_PENALTY / 2 * weights @ weights,
        gradient + L2_PENALTY * weights,
        hessian.reshape(FEATURES, FEATURES) + L2_PENALTY * np.eye(FEATURES),
    )
