"""Toxicity scores from a chain of linear classifiers.

The labels are predicted one after another. Each label has its own logistic
model over the words of the text, and the models of later labels also see the
probabilities of the earlier ones. While training, those earlier probabilities
come from models that did not see the document (out-of-fold), so a later model
learns how far it can trust them on new documents.

Features are words and word beginnings of four and five bytes, hashed into
``2**BITS`` places; a feature counts once per text. Beginnings let the model
recognise inflected and compound forms of a stem that it saw in other words.

Training takes at most ``sample_rows`` labelled documents, chosen by a hash of
their id; this bound also fixes the driver's memory. Scoring runs over whole
texts in Arrow batches, beside Spark's own partitions. Both work on ``CHUNK_BYTES`` of
text at a time, since the arrays of features take many times the size of their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm import textbytes

BITS = 18
CHUNK_BYTES = 500_000
_BEGINNINGS = (4, 5)
#: Texts of either class that every feature is taken to have had besides those seen.
SMOOTH = 10
#: Least absolute log-odds of a feature that is used.
CUT = 1.5


def chunk_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct features of some consecutive texts at a time, and where each text's begin."""
    # Lower-casing copies the texts, so a large batch is cut before that.
    for start in range(0, len(column), 1000):
        for chunk in textbytes.chunks(column.slice(start, 1000), lower=True, size=CHUNK_BYTES):
            starts, ends, firsts = chunk.words(textbytes.WORD)
            text = np.repeat(np.arange(len(chunk), dtype=np.int64), np.diff(firsts)) << BITS
            parts = [text | _place(chunk.hashes(starts, ends))]
            for n in _BEGINNINGS:
                longer = ends - starts > n
                begin = starts[longer]
                parts.append(text[longer] | _place(chunk.hashes(begin, begin + n) + np.uint64(n)))
            keys = np.unique(np.concatenate(parts))
            counts = np.bincount(keys >> BITS, minlength=len(chunk))
            yield (keys & ((1 << BITS) - 1)).astype(np.int32), np.concatenate([[0], np.cumsum(counts)])


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, and where each text's begin."""
    found = list(chunk_features(column))
    if not found:
        return np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)
    counts = np.concatenate([np.diff(firsts) for _, firsts in found])
    return np.concatenate([features for features, _ in found]), np.concatenate([[0], np.cumsum(counts)])


def _place(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


@dataclass
class LinearModel:
    """Logistic regression over hashed features and the logits of earlier labels."""

    words: np.ndarray
    bias: float
    earlier: np.ndarray

    def predict(self, features: np.ndarray, firsts: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.words[features], dtype=np.float64)])
        return _sigmoid(sums[firsts[1:]] - sums[firsts[:-1]] + earlier @ self.earlier + self.bias)


def fit_linear(features: np.ndarray, firsts: np.ndarray, earlier: np.ndarray, label: np.ndarray, rounds: int = 60) -> LinearModel:
    """Fit by gradient descent on features scaled by their class log-odds.

    With one class only, or no rows, the model gives the smoothed share of
    positives for every text.
    """
    size, n = 1 << BITS, len(label)
    share = (label.sum() + 0.5) / (n + 1)
    model = LinearModel(np.zeros(size, dtype=np.float32), float(_logit(np.array(share))), np.zeros(earlier.shape[1]))
    if n == 0 or label.min() == label.max():
        return model
    rows = np.repeat(np.arange(n), np.diff(firsts))
    positive = np.bincount(features, weights=label[rows], minlength=size)
    total = np.bincount(features, minlength=size)
    # Smoothed towards no difference between the classes, so rare words stay near 0.
    odds = np.log((positive + SMOOTH * share) / (total - positive + SMOOTH * (1 - share)) * (1 - share) / share)
    odds = np.where((total >= 3) & (np.abs(odds) >= CUT), odds, 0.0)
    used = odds[features] != 0
    features, rows = features[used], rows[used]
    value = odds[features]
    scale, bias, link = np.zeros(size), model.bias, np.zeros(earlier.shape[1])
    seen_scale, seen_bias, seen_link = np.full(size, 1e-8), 1e-8, np.full(earlier.shape[1], 1e-8)
    for _ in range(rounds):
        score = np.bincount(rows, weights=value * scale[features], minlength=n) + earlier @ link + bias
        error = (_sigmoid(score) - label) / n
        slope = np.bincount(features, weights=value * error[rows], minlength=size) + 1e-6 * scale
        slope_link, slope_bias = earlier.T @ error + 1e-4 * link, error.sum()
        seen_scale += slope**2
        seen_link += slope_link**2
        seen_bias += slope_bias**2
        scale -= 0.1 * slope / np.sqrt(seen_scale)
        link -= 0.1 * slope_link / np.sqrt(seen_link)
        bias -= 0.1 * slope_bias / np.sqrt(seen_bias)
    return LinearModel((scale * odds).astype(np.float32), float(bias), link)


def _rows_of(features: np.ndarray, firsts: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = np.diff(firsts)
    return features[np.repeat(keep, counts)], np.concatenate([[0], np.cumsum(counts[keep])])


@dataclass
class ToxicityChain:
    """The fitted models, in the order in which they are applied."""

    labels: list[str]
    models: list[LinearModel] = field(default_factory=list)
    #: Training rows that do not have the last label.
    negatives: int = 0

    def predict(self, texts: pa.Array) -> np.ndarray:
        """One row per text and one probability per label."""
        out = np.zeros((len(texts), len(self.labels)))
        row = 0
        for features, firsts in chunk_features(texts):
            part = out[row : row + len(firsts) - 1]
            for k, model in enumerate(self.models):
                part[:, k] = model.predict(features, firsts, _logit(part[:, :k]))
            row += len(part)
        return out

    def probabilities(self, text: Column) -> Column:
        """Probabilities of the labels, in chain order, as ``array<double>``.

        A null text is scored like an empty one.
        """
        @F.arrow_udf("array<double>")
        def score(texts: pa.Array) -> pa.Array:
            found = self.predict(texts)
            offsets = np.arange(len(found) + 1, dtype=np.int32) * len(self.labels)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))

        return score(text)


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    order: list[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = 12_000,
    folds: int = 3,
) -> ToxicityChain:
    """Train the chain on documents that have all labels of ``order`` (0 or 1).

    ``sample_rows`` bounds the training rows. Rows with a null id or label are
    left out. With no usable row, every text gets a probability of one half.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    # Only labels that have a document count towards the limit.
    given = labels.join(texts.select(F.col("_id").alias(id_col)), id_col, "left_semi")
    for name in order:
        given = given.where(F.col(name).isNotNull())
    chosen = (
        given.select(F.col(id_col).alias("_id"), *[F.col(name).cast("double").alias(f"_y{k}") for k, name in enumerate(order)])
        .orderBy(F.xxhash64("_id"), "_id", *[f"_y{k}" for k in range(len(order))])
        .limit(sample_rows)
    )
    # The chosen rows are at most sample_rows pairs of numbers: safe to broadcast.
    found = texts.join(F.broadcast(chosen), "_id").select("_id", "_text", *[f"_y{k}" for k in range(len(order))])
    schema = "_id string, _features array<int>, " + ", ".join(f"_y{k} double" for k in range(len(order)))

    def extract(batches):
        for batch in batches:
            features, firsts = text_features(batch.column(1))
            lists = pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), pa.array(features))
            ids = batch.column(0).cast(pa.string())
            yield pa.RecordBatch.from_arrays([ids, lists, *batch.columns[2:]], names=["_id", "_features", *batch.schema.names[2:]])

    table = found.mapInArrow(extract, schema).toArrow().sort_by("_id").combine_chunks()
    lists = table.column("_features").combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.chunk(0) if lists.num_chunks else pa.array([], pa.list_(pa.int32()))
    features = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int32)
    firsts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))]).astype(np.int64)
    truth = [table.column(f"_y{k}").to_numpy() for k in range(len(order))]

    n = len(firsts) - 1
    fold = np.arange(n) % folds
    chain = ToxicityChain(list(order), negatives=int((truth[-1] == 0).sum()))
    unseen = np.zeros((n, len(order)))
    for k, label in enumerate(truth):
        earlier = _logit(unseen[:, :k])
        chain.models.append(fit_linear(features, firsts, earlier, label))
        if k + 1 == len(order):
            break
        for part in range(folds):
            rest, held = fold != part, fold == part
            model = fit_linear(*_rows_of(features, firsts, rest), earlier[rest], label[rest])
            unseen[held, k] = model.predict(*_rows_of(features, firsts, held), earlier[held])
    return chain


LABELS = ["low_quality", "toxic"]


def document_chain(spark: SparkSession, data_dir: str, docs: DataFrame) -> ToxicityChain:
    """The chain for the ``documents`` tables: low quality first, then toxic.

    Raises ``ValueError`` if no document is labelled as not toxic, since the chain
    would then take every text for toxic.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = fit_chain(docs, labels, LABELS)
    if not chain.negatives and not docs.isEmpty():
        raise ValueError(
            f"toxicity cannot be learned from {data_dir}/labels.parquet: no row has the doc_id of a document, "
            "a value for both quality and toxic, and toxic = 0"
        )
    return chain


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probabilities of low quality and of toxicity, and the verdict.

    Returns ``doc_id``, ``low_quality`` and ``toxicity`` (probabilities) and
    ``toxic`` (1 from a toxicity of one half on, else 0).
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    chain = document_chain(spark, data_dir, docs)
    return docs.select("doc_id", chain.probabilities(F.col("text")).alias("p")).select(
        "doc_id",
        F.col("p")[0].alias("low_quality"),
        F.col("p")[1].alias("toxicity"),
        (F.col("p")[1] >= 0.5).cast("int").alias("toxic"),
    )


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents whose probability of being toxic is under one half, all columns kept."""
    chain = document_chain(spark, data_dir, docs)
    return docs.where(chain.probabilities(docs["text"])[1] < 0.5)
