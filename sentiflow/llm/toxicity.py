"""Toxicity scores from averaged subword embeddings.

A word is the mean of the embeddings of its character n-grams and itself, and a text the mean of
its words; a softmax over that mean separates toxic from other texts.  Embeddings and softmax are
trained together in numpy.  A misspelling shares most n-grams with the word it comes from, so it
scores like it although no training text held it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sentiflow.llm import tables
from sentiflow.llm.bytewords import ALPHANUMERIC, Texts, chunks, subwords, words

#: Most documents of each label that the model is fitted to, and the longest text (characters) among them.
TRAIN_DOCUMENTS = 1500
TRAIN_CHARACTERS = 50_000
BUCKETS = 1 << 17
GRAMS = (3, 4, 5)
SIZE = 8
#: Score from which a text counts as toxic.
TOXIC_SCORE = 0.3


def _bags(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Subword bags as (text, bucket, weight) triples; the weights of a text sum to 1."""
    found = words(texts, ALPHANUMERIC)
    _, first, kind = np.unique(found.hashes, return_index=True, return_inverse=True)
    buckets, owners = subwords(texts.data, found.starts[first], found.ends[first], GRAMS, BUCKETS)
    order = np.argsort(owners, kind="stable")
    buckets, sizes = buckets[order], np.bincount(owners, minlength=len(first))
    text = found.text_of()
    begin = (np.cumsum(sizes) - sizes)[kind]
    counts = sizes[kind]
    at = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(begin, counts)
    weight = 1 / (counts * np.diff(found.bounds)[text])
    return np.repeat(text, counts), buckets[at], np.repeat(weight, counts)


@dataclass
class Classifier:
    """Subword embeddings (buckets x size), softmax weights (size x 2) and offsets."""

    embeddings: np.ndarray
    softmax: np.ndarray
    offsets: np.ndarray

    def bucket_margins(self) -> np.ndarray:
        """What each subword adds to the log odds of toxic; means and the softmax's inner product commute."""
        return self.embeddings @ (self.softmax[:, 1] - self.softmax[:, 0])


def fit(texts: list[str], toxic: np.ndarray, rounds: int = 12, seed: int = 3) -> Classifier:
    """Train embeddings and softmax together by Adagrad on batches of 64 texts."""
    random = np.random.default_rng(seed)
    model = Classifier(random.normal(0, 0.1, (BUCKETS, SIZE)), random.normal(0, 0.1, (SIZE, 2)), np.zeros(2))
    bags = []
    for part in chunks(pa.array(texts, pa.string())):
        text, bucket, weight = _bags(part)
        merged, where = np.unique(text * BUCKETS + bucket, return_inverse=True)
        sums = np.bincount(where, weight, len(merged)).astype(np.float32)
        cuts = np.searchsorted(merged, np.arange(1, len(part.bounds) - 1) * BUCKETS)
        bags += zip(np.split((merged % BUCKETS).astype(np.int32), cuts), np.split(sums, cuts))
    power = [np.full_like(x, 1e-8) for x in (model.embeddings, model.softmax, model.offsets)]
    for _ in range(rounds):
        for batch in np.array_split(random.permutation(len(bags)), max(len(bags) // 64, 1)):
            if not len(batch):
                continue
            buckets, weights = (np.concatenate([bags[k][j] for k in batch]) for j in (0, 1))
            owner = np.repeat(np.arange(len(batch)), [len(bags[k][0]) for k in batch])
            parts = model.embeddings[buckets] * weights[:, None]
            means = np.column_stack([np.bincount(owner, column, len(batch)) for column in parts.T])
            odds = means @ model.softmax + model.offsets
            shares = np.exp(odds - odds.max(axis=1, keepdims=True))
            error = np.eye(2)[toxic[batch]] - shares / shares.sum(axis=1, keepdims=True)
            used, where = np.unique(buckets, return_inverse=True)
            pull = (error @ model.softmax.T)[owner] * weights[:, None]
            slopes = (np.column_stack([np.bincount(where, column, len(used)) for column in pull.T]), means.T @ error, error.sum(axis=0))
            for values, squares, slope, rows in zip((model.embeddings, model.softmax, model.offsets), power, slopes, (used, slice(None), slice(None))):
                squares[rows] += slope * slope
                values[rows] += 0.2 * slope / np.sqrt(squares[rows])
    return model


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` to ``docs`` (text); a text without words has the score of the offsets alone."""
    margins, offset = model.bucket_margins(), float(model.offsets[1] - model.offsets[0])
    source = docs.drop("score", "predicted")
    at = source.columns.index("text")
    names = [*source.columns, "score"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(at)):
                found = words(texts, ALPHANUMERIC)
                _, first, kind = np.unique(found.hashes, return_index=True, return_inverse=True)
                buckets, owners = subwords(texts.data, found.starts[first], found.ends[first], GRAMS, BUCKETS)
                of_kind = np.bincount(owners, margins[buckets], len(first)) / np.maximum(np.bincount(owners, minlength=len(first)), 1)
                sums = np.concatenate([[0.0], np.cumsum(of_kind[kind])])[found.bounds]
                odds = np.diff(sums) / np.maximum(np.diff(found.bounds), 1) + offset
                yield pa.RecordBatch.from_arrays([*(x[texts.rows] for x in batch.columns), pa.array(1 / (1 + np.exp(-odds)))], names)

    scored = source.mapInArrow(rate, StructType([*source.schema, StructField("score", DoubleType())]))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def fit_on_sample(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit to at most ``TRAIN_DOCUMENTS`` different texts of each label.

    The sample holds more toxic texts than the corpus, so the offsets are moved to the corpus's shares.
    """
    usable = docs.select("doc_id", "text", F.xxhash64("text").alias("hash")).where(F.length("text") <= TRAIN_CHARACTERS)
    known = usable.select("doc_id", "hash").join(labels.select("doc_id", "toxic").dropna(), "doc_id")
    # Only hashes meet the labels; the chosen texts, a bounded number, are fetched afterwards.
    chosen = tables.sample_by_label(known.select(F.col("hash").alias("text"), "toxic"), "toxic", TRAIN_DOCUMENTS).withColumnRenamed("text", "hash")
    sample = usable.join(F.broadcast(chosen), "hash").dropDuplicates(["hash", "toxic"]).orderBy("hash", "toxic").toPandas()
    toxic = sample["toxic"].to_numpy(int)
    model = fit(sample["text"].tolist(), toxic)
    for label, rows in sample.groupby("toxic"):
        model.offsets[int(label)] += np.log(rows["n_texts"].iloc[0] / len(rows))
    return model


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model fitted without the quarter of them that is held out."""
    docs = tables.read(spark, folder, "documents")
    held_out: Column = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_on_sample(docs.where(~held_out), tables.read(spark, folder, "labels"))
    return score(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
