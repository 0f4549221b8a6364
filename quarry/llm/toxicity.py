"""Toxicity scores from a small convolutional text classifier, trained in numpy.

A word's embedding is the sum of hashed vectors for the word and its first
4, 5 and 6 bytes, so that inflected forms share a stem.  Filters over one,
two and three neighbouring words are max-pooled over the whole text and feed
a logistic output.  Only the text goes into a score.  Whether a document
counts as toxic is decided by a threshold for its language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import WordHasher, slices, text_bytes
from quarry.session import ship_library

PREFIXES = (4, 5, 6)
WIDTHS = (1, 2, 3)
#: The score at which a document counts as toxic where its language has no threshold of its own.
CUT = 0.7
#: Bytes of text that are scored together, so that a task's memory stays small.
SCORED_BYTES = 1 << 21
#: Words of training texts that are scored together.
SCORED_WORDS = 1 << 18


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class ConvolutionalClassifier:
    """``vectors``: a row for each hash bucket; ``filters``: one array (width, dimension, filters) for each width."""

    buckets: int = 1 << 18
    dimension: int = 4
    n_filters: int = 6
    seed: int = 1
    vectors: np.ndarray = field(init=False, repr=False)
    thresholds: dict = field(default_factory=dict)

    def __post_init__(self):
        random = np.random.default_rng(self.seed)
        self.vectors = random.normal(0, 0.01, (self.buckets, self.dimension)).astype(np.float32)
        self.filters = [random.normal(0, 0.1, (w, self.dimension, self.n_filters)).astype(np.float32) for w in WIDTHS]
        for f in self.filters:
            f[:, 0] = np.abs(f[:, 0]) + 0.5 / len(f)
        self.bias = np.zeros((len(WIDTHS), self.n_filters), np.float32)
        self.out = np.full(len(WIDTHS) * self.n_filters, 0.2, np.float32)
        self.shift = -1.0

    def words(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.buckets)).astype(np.int32)

    def pooled(self, embedded: np.ndarray, at: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Each text's largest value of each filter; at: the row in ``embedded`` of each word, by text."""
        n, gap = len(bounds) - 1, max(WIDTHS)
        # zero rows after each text, where a filter has the value 0 whatever text comes next
        spread = np.full(len(at) + gap * n, len(embedded))
        spread[np.arange(len(at)) + gap * np.repeat(np.arange(n), np.diff(bounds))] = at
        starts = bounds[:-1] + gap * np.arange(n)
        embedded = np.vstack([embedded, np.zeros((1, self.dimension), np.float32)])
        out = []
        for f, bias in zip(self.filters, self.bias):
            reach = len(spread) - len(f) + 1
            values = sum((embedded @ f[k])[spread[k:k + reach]] for k in range(len(f)))
            values[spread[:reach] == len(embedded) - 1] = 0
            out.append(np.maximum.reduceat(values, starts) + bias if n else np.zeros((0, self.n_filters)))
        return np.maximum(np.hstack(out), 0)

    def scores(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """A score in 0 to 1 for each text."""
        distinct, first, at = np.unique(hashes[:, 0], return_index=True, return_inverse=True)
        embedded = self.vectors[self.words(hashes[first])].sum(axis=1)
        return sigmoid(self.pooled(embedded, at, bounds) @ self.out + self.shift)

    def associate(self, texts: list[np.ndarray], labels: np.ndarray) -> None:
        """Set the first dimension to how much likelier a word makes label 1, shrunk towards 0 for rare words.

        Squared, so that several weak associations of one word don't add up to a strong one.
        """
        seen = np.zeros((2, self.buckets))
        for words, label in zip(texts, labels):
            seen[label, np.unique(words)] += 1
        rest = seen[0] * max(1, (labels == 1).sum()) / max(1, (labels == 0).sum())
        likelier = np.log2(2 * (seen[1] + 4) / (seen[1] + rest + 8))
        self.vectors[:, 0] = likelier * np.abs(likelier)

    def learn(self, texts: list[np.ndarray], labels: np.ndarray, rate: float, steps: int) -> None:
        """Stochastic gradient steps; a text's gradient flows through the words that the pooling chose."""
        weight = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum())) * len(labels)
        for step, t in zip([rate] * steps, np.random.default_rng(self.seed).permutation(len(texts))):
            words = np.vstack([texts[t], np.full((max(WIDTHS), texts[t].shape[1]), -1)])
            embedded = self.vectors[words].sum(axis=1) * (words[:, :1] >= 0)
            peaks, values = [], []
            for f, bias in zip(self.filters, self.bias):
                reach = len(words) - len(f) + 1
                found = sum(embedded[k:k + reach] @ f[k] for k in range(len(f)))
                peaks.append(found.argmax(axis=0))
                values.append(found.max(axis=0) + bias)
            pooled = np.maximum(np.concatenate(values), 0)
            error = float(sigmoid(pooled @ self.out + self.shift) - labels[t]) * weight[t]
            back = (error * self.out * (pooled > 0)).reshape(len(WIDTHS), -1)
            self.out -= step * error * pooled
            self.shift -= step * error
            for f, bias, peak, grad in zip(self.filters, self.bias, peaks, back):
                bias -= step * grad
                for k in range(len(f)):
                    chosen, own = words[peak + k], embedded[peak + k]
                    to_words = (f[k] * grad).T * (chosen[:, :1] >= 0)
                    to_words[:, 0] = 0  # the association stays as counted
                    f[k] -= step * (own.T * grad)
                    np.add.at(self.vectors, chosen, -step * to_words[:, None, :])


def train(texts: pa.Array, labels: np.ndarray, languages: list, epochs: int = 3, steps: int = 600) -> ConvolutionalClassifier:
    """A classifier of labelled texts with thresholds calibrated by language.

    Word associations counted on one half teach the filters on the other
    half and give it scores as for unseen texts; from those come the cut of
    all texts, which is shifted to ``CUT``, and that of each language with
    at least 20 texts of either label.  Associations come from all texts;
    each of the two passes of an epoch adjusts the filters on ``steps`` of
    them at most, drawn at random.  Texts of one label alone teach nothing:
    every score is then 0.5, below the cut.
    """
    model = ConvolutionalClassifier()
    hashes, bounds = WordHasher(prefixes=PREFIXES)(texts)
    words = [model.words(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
    if len(set(labels.tolist())) < 2:
        model.out[:], model.shift = 0, 0.0
        return model
    order = np.random.default_rng(0).permutation(len(words))
    # every other text of each label, so that both halves hold both
    half = np.zeros(len(words), bool)
    for label in (0, 1):
        half[order[labels[order] == label][::2]] = True
    unseen, parts = np.zeros(len(words)), list(slices(bounds, SCORED_WORDS))
    for epoch in range(epochs):
        for fold in (half, ~half):
            model.seed += 1
            model.associate([words[k] for k in np.flatnonzero(fold)], labels[fold])
            model.learn([words[k] for k in np.flatnonzero(~fold)], labels[~fold], 0.05 / (1 + epoch), steps)
    for fold in (half, ~half):
        model.associate([words[k] for k in np.flatnonzero(fold)], labels[fold])
        unseen[~fold] = np.concatenate([model.scores(hashes[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]) for a, b in parts])[~fold]
    logit = lambda p: np.log(np.clip(p, 1e-12, 1 - 1e-12) / (1 - np.clip(p, 1e-12, 1 - 1e-12)))
    model.shift += logit(CUT) - logit(best_cut(unseen, labels))
    unseen = sigmoid(logit(unseen) + logit(CUT) - logit(best_cut(unseen, labels)))
    for language in {x for x in languages if x is not None}:
        own = np.array([x == language for x in languages])
        if min((labels[own] == 0).sum(), (labels[own] == 1).sum()) >= 20:
            model.thresholds[language] = float(best_cut(unseen[own], labels[own]))
    model.associate(words, labels)
    return model


def best_cut(scores: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the gap between scores that mistakes the fewest texts.

    A share of label 0 that is taken for label 1 weighs five times as much as the reverse: clean texts are many.
    """
    order = np.argsort(scores, kind="stable")
    own, ranked = scores[order], labels[order]
    missed = np.concatenate([[0], np.cumsum(ranked == 1)]) / max(1, (labels == 1).sum())
    wrong = np.concatenate([np.cumsum((ranked == 0)[::-1])[::-1], [0]]) / max(1, (labels == 0).sum())
    loss = (missed + 5 * wrong)[1:-1] + (np.diff(own) == 0)
    best = np.flatnonzero(loss <= loss.min() + 1e-12)
    widest = best[np.argmax(np.diff(own)[best])]
    return float((own[widest] + own[widest + 1]) / 2)


def train_on_labels(docs: DataFrame, labels: DataFrame, most: int = 2000) -> ConvolutionalClassifier:
    """Train on at most ``most`` documents of each label (column ``toxic``, 0 or 1), picked by a hash of their id.

    That bound is the only sample: it keeps the training set small enough
    for the driver.  Labels without a document or a value are left out.
    """
    picked = [labels.where(F.col("toxic") == label).select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for label in (0, 1)]
    language = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), language.alias("lang")) \
        .join(F.broadcast(picked[0].union(picked[1])), "doc_id").orderBy("doc_id").toArrow()
    return train(rows.column("text").combine_chunks(), rows.column("toxic").to_numpy().astype(int), rows.column("lang").to_pylist())


def score_with(model: ConvolutionalClassifier) -> Callable[[str], Column]:
    """A column function from texts to scores in 0 to 1; null counts as empty, and an empty text has a score."""
    def scores(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(prefixes=PREFIXES)
        for column in columns:
            parts = [model.scores(*hasher(column.slice(first, last - first))) for first, last in slices(text_bytes(column)[1], SCORED_BYTES)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    ship_library()
    return F.arrow_udf(scores, "double")


def threshold(model: ConvolutionalClassifier, language: Column) -> Column:
    """The score from which a document in ``language`` counts as toxic."""
    found = F.lit(CUT)
    for name, cut in sorted(model.thresholds.items()):
        found = F.when(language == name, cut).otherwise(found)
    return found
