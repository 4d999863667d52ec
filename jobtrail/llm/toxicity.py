"""Scores toxicity with classifiers learned from confirmed examples and unlabelled text.

Most toxic text is never labelled, so a document without a positive label can't
serve as a negative example. Positive-unlabelled learning estimates the risk on
negatives from the unlabelled documents, less what the positives among them add
at the class prior. That estimate can't truly be negative; where it gets so, the
model fits single documents, and the step goes the other way.

Words and their stems are the features. Training runs on a bounded
sample; every document is scored, in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm.hashing import SMALL_SLICE_BYTES, find_words, split_closing_marks, stem_hashes, text_bytes, text_slices
from jobtrail.llm.tables import read_table

STEMS = (5, 6, 7, 8)
NO_FEATURE = 0
HELD_OUT_FOLD = 2


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of texts: 32-bit hashes of the words and their stems, and the text each belongs to.

    A stem is the beginning of a word, so that inflected and compound forms of a
    word share features. A short word has no stems of its own; ``NO_FEATURE`` stands
    in their place.
    """
    for low, high in text_slices(texts, SMALL_SLICE_BYTES):
        data, offsets = text_bytes(texts[low:high])
        starts, ends = split_closing_marks(data, *find_words(data, offsets)[:2])
        hashes = (stem_hashes(data, starts, ends, STEMS) >> np.uint64(32)).astype(np.uint32)
        hashes[1:][hashes[1:] == hashes[0]] = NO_FEATURE
        owner = np.searchsorted(offsets, starts, side="right") - 1
        yield hashes, owner


def pack(feature: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A feature and how often it occurs, in one integer."""
    return feature.astype(np.uint64) << np.uint64(32) | counts.astype(np.uint64)


def unpack(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features and their strength, which grows with the logarithm of the count."""
    return (packed >> np.uint64(32)).astype(np.int64), np.log2(1.0 + (packed & np.uint64(0xFFFFFFFF)))


class Vocabulary:
    """A sorted set of features; finds them in texts and gives their places in the set."""

    def __init__(self, features: np.ndarray):
        self.features = np.unique(features[features != NO_FEATURE])
        self.hint = np.zeros(1 << 20, dtype=bool)
        self.hint[self.features >> 12] = True

    def find(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """For slices of texts: the text of every feature found, its place packed with its count, and the number of texts."""
        slices = text_slices(texts, SMALL_SLICE_BYTES)
        for (low, high), (hashes, owner) in zip(slices, text_features(texts), strict=True):
            maybe = self.hint[hashes >> 12]
            owner, hashes = np.broadcast_to(owner, hashes.shape)[maybe], hashes[maybe]
            place = np.searchsorted(self.features, hashes)
            known = np.flatnonzero(self.features[np.minimum(place, len(self.features) - 1)] == hashes) if len(self.features) else []
            pairs, counts = np.unique(owner[known] * len(self.features) + place[known], return_counts=True)
            owner, place = np.divmod(pairs, max(1, len(self.features)))
            yield owner, pack(place, counts), high - low


@dataclass
class Examples:
    """Places and strengths of features in documents, one document after the other."""

    places: np.ndarray
    strengths: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, packed: list[bytes]) -> Examples:
        sets = [np.frombuffer(one, dtype=np.uint64) for one in packed]
        return cls(*unpack(np.concatenate([*sets, np.zeros(0, np.uint64)])), np.array([len(one) for one in sets], dtype=np.int64))

    @classmethod
    def joined(cls, parts: list[Examples]) -> Examples:
        return cls(*(np.concatenate([getattr(part, name) for part in parts]) for name in ("places", "strengths", "sizes")))

    def within(self, features: np.ndarray) -> Examples:
        """The same documents with only the given sorted features, as places among them."""
        kept = np.isin(self.places, features)
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)[kept]
        return Examples(np.searchsorted(features, self.places[kept]), self.strengths[kept], np.bincount(owner, minlength=len(self.sizes)))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        return np.bincount(owner, weights=weights[self.places] * self.strengths, minlength=len(self.sizes)) + weights[-1]

    def gradient(self, per_document: np.ndarray, n_weights: int) -> np.ndarray:
        out = np.bincount(self.places, weights=np.repeat(per_document, self.sizes) * self.strengths, minlength=n_weights)
        out[-1] = per_document.sum()
        return out / len(self.sizes)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def train(
    positive: Examples, unlabelled: Examples, prior: float, n_features: int, steps: int = 150, rate: float = 0.1
) -> np.ndarray:
    """Weights of a linear classifier (the last is the bias) of least non-negative risk.

    A penalty on absolute weights, larger for fewer examples, first keeps out words
    whose share among the examples may be chance. It also shrinks the others, so
    those above a fiftieth of the largest weight are fitted again with a tenth of it.
    With few examples it also drops telling words that mostly come with others, so
    words far more frequent among the examples than in unlabelled text return.
    """
    penalty = prior / np.sqrt(len(positive.sizes))
    first = np.abs(fit(positive, unlabelled, prior, n_features, penalty, steps, rate)[:-1])
    chosen = np.flatnonzero((first > 0.02 * first.max(initial=0)) | (excess(positive, unlabelled, n_features) > 6))
    weights = np.zeros(n_features + 1)
    weights[[*chosen, -1]] = fit(
        positive.within(chosen), unlabelled.within(chosen), prior, len(chosen), penalty / 10, steps, rate)
    return calibrate(weights, positive, unlabelled, prior)


def excess(positive: Examples, unlabelled: Examples, n_features: int) -> np.ndarray:
    """By how many standard errors more of the examples than of the unlabelled texts have a feature."""
    n, m = len(positive.sizes), len(unlabelled.sizes)
    ones, others = (np.bincount(side.places, minlength=n_features) for side in (positive, unlabelled))
    share = (ones + others + 1) / (n + m + 2)
    return (ones / n - others / m) / np.sqrt(share * (1 - share) * (1 / n + 1 / m))


def calibrate(weights: np.ndarray, positive: Examples, unlabelled: Examples, prior: float, max_scale: float = 4.0) -> np.ndarray:
    """Sets the bias and scale of a classifier so that its estimates can be read as probabilities.

    The mean estimate for unlabelled text has to be the class prior. The mean of
    squared estimates there has to be the prior times the mean estimate for
    confirmed examples. It is less where penalties have kept the weights too small.
    """
    weights = weights.copy()
    known, rest = positive.scores(weights), unlabelled.scores(weights)

    def bias(scale: float) -> float:
        low, high = -30.0 * scale, 30.0 * scale
        for _ in range(50):
            middle = (low + high) / 2
            low, high = (low, middle) if sigmoid(scale * rest + middle).mean() > prior else (middle, high)
        return low

    scale, high = 1.0, max_scale
    for _ in range(12):
        middle = (scale + high) / 2
        shift = bias(middle)
        timid = np.square(sigmoid(middle * rest + shift)).mean() < prior * sigmoid(middle * known + shift).mean()
        scale, high = (middle, high) if timid else (scale, middle)
    shift = bias(scale)
    weights *= scale
    weights[-1] += shift
    return weights


def fit(
    positive: Examples, unlabelled: Examples, prior: float, n_features: int, penalty: float, steps: int, rate: float
) -> np.ndarray:
    """Minimises the non-negative risk of the logistic loss by Adam's steps, with a penalty on absolute weights."""
    weights = np.zeros(n_features + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        p, u = sigmoid(positive.scores(weights)), sigmoid(unlabelled.scores(weights))
        negative_risk = np.mean(-np.log1p(-np.minimum(u, 1 - 1e-12))) - prior * np.mean(-np.log1p(-np.minimum(p, 1 - 1e-12)))
        on_negatives = unlabelled.gradient(u, len(weights)) - prior * positive.gradient(p, len(weights))
        slope = prior * positive.gradient(p - 1, len(weights)) + on_negatives if negative_risk >= 0 else -on_negatives
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        pace = rate / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
        weights -= pace * mean / (1 - 0.9**step)
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(np.abs(weights[:-1]) - pace[:-1] * penalty, 0)
    return weights


def held_out(id_col: str = "doc_id", folds: int = 4) -> Column:
    """Whether a document's label is kept from training (never so without an id)."""
    fold = F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
    return F.coalesce(fold == HELD_OUT_FOLD, F.lit(False))


@dataclass
class ToxicityModel:
    """Linear classifiers over one vocabulary: a row of ``weights`` per word or stem, and a last one of biases."""

    vocabulary: Vocabulary
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for owner, packed, n in self.vocabulary.find(texts):
            place, strength = unpack(packed)
            sums = [np.bincount(owner, weights=column[place] * strength, minlength=n) + column[-1] for column in self.weights.T]
            out.append(np.mean([sigmoid(one) for one in sums], axis=0))
        return np.concatenate(out)


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, max_positive: int = 4_000, max_unlabelled: int = 20_000, min_share: float = 0.01,
    n_models: int = 3, id_col: str = "doc_id", text_col: str = "text",
) -> ToxicityModel:
    """``n_models`` classifiers learned from documents that aren't held out.

    About ``max_positive`` documents with label 1 and ``max_unlabelled`` documents
    of any kind are drawn by a hash of their id, fewer if there are fewer; those
    are the bounds of what reaches the driver. Every classifier gets a share of
    the unlabelled ones. The class prior is the share of label 1. Words and stems
    in less than ``min_share`` of the documents with label 1, or in one only, are
    no features. Without a label 1 there is nothing to learn, and scores are 0.
    """
    key = F.col(id_col).cast("bigint").alias("__id")
    marked = labels.where(~held_out(id_col)).groupBy(key).agg(F.max(F.col("toxic").cast("int")).alias("__toxic"))
    n_toxic, n_labels = marked.agg(F.sum("__toxic"), F.count("__toxic")).first()
    nothing = ToxicityModel(Vocabulary(np.zeros(0, np.uint32)), np.full((1, 1), -np.inf))
    if not n_toxic:
        return nothing
    prior = min(n_toxic / n_labels, 0.9)
    draw = lambda seed, share: F.pmod(F.xxhash64(F.lit(seed), "__id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, share))
    rows = docs.where(~held_out(id_col)).select(key, F.coalesce(F.col(text_col), F.lit("")).alias("__text"))

    @F.arrow_udf("binary")
    def all_features(texts: pa.Array) -> pa.Array:
        out = []
        slices = text_slices(texts, SMALL_SLICE_BYTES)
        for (low, high), (hashes, owner) in zip(slices, text_features(texts), strict=True):
            bounds = np.searchsorted(owner, np.arange(high - low + 1))
            out += [pack(*np.unique(hashes[:, a:b], return_counts=True)).tobytes()
                    for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.array(out, pa.binary())

    confirmed = marked.where((F.col("__toxic") == 1) & draw(1, max_positive / n_toxic)).select("__id")
    # At most about max_positive ids, so the texts need no shuffle.
    positive = rows.join(F.broadcast(confirmed), "__id").select("__id", all_features("__text").alias("features"))
    positive = sorted(map(bytes, positive.toPandas()["features"]))
    if not positive:
        return nothing
    features = [(np.frombuffer(one, np.uint64) >> np.uint64(32)).astype(np.uint32) for one in positive]
    seen, counts = np.unique(np.concatenate(features), return_counts=True)
    del features
    vocabulary = Vocabulary(seen[counts >= max(2, min_share * len(positive))])
    # A few documents at a time, as most of their features aren't in the vocabulary.
    known = Examples.joined([Examples.of(positive[k:k + 100]).within(vocabulary.features) for k in range(0, len(positive), 100)])
    del positive

    @F.arrow_udf("binary")
    def known_features(texts: pa.Array) -> pa.Array:
        out = []
        for owner, packed, n in vocabulary.find(texts):
            bounds = np.searchsorted(owner, np.arange(n + 1))
            out += [packed[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.array(out, pa.binary())

    unlabelled = rows.where(draw(2, max_unlabelled / max(1, docs.count()))).select(known_features("__text").alias("features"))
    unlabelled = sorted(map(bytes, unlabelled.toPandas()["features"]))
    parts = [unlabelled[n::n_models] for n in range(n_models) if unlabelled[n::n_models]]
    if not parts:
        return nothing
    weights = np.array([train(known, Examples.of(part), prior, len(vocabulary.features)) for part in parts]).T
    used = np.flatnonzero(weights[:-1].any(axis=1))
    return ToxicityModel(Vocabulary(vocabulary.features[used]), weights[[*used, -1]])


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """How toxic a text is, 0 to 1: the mean of the classifiers' estimates for the whole of it.

    Repeated words count by the logarithm of their number. Null and empty texts
    get the estimate for a text without known words.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return score(F.coalesce(text, F.lit("")))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Adds ``toxicity`` to the documents, in place of a column of that name."""
    return docs.withColumn("toxicity", toxicity_of(F.col(text_col), model))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of those not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))
