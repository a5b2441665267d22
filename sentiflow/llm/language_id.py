"""Language identification by a linear-chain conditional random field over words.

A word's evidence is the sum of weights of its affixes, inner n-grams and itself as a lexicon entry;
learned transition weights say how readily a text changes language between two words.  Forward and
backward recursions give each word its probability for every language, also in mixed texts, and a
text's language is the one with the largest mean over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from sentiflow.llm import chains, tables
from sentiflow.llm.bytewords import ALPHANUMERIC, Texts, chunks, subwords, words

#: Most documents of each language that the model is fitted to, and the longest text (characters) among them.
TRAIN_DOCUMENTS = 200
TRAIN_CHARACTERS = 100_000
BUCKETS = 1 << 18
GRAMS = (2, 3, 4)
UNKNOWN = "und"

_LETTERS = ALPHANUMERIC.copy()
_LETTERS[ord("0"):ord("9") + 1] = False


@dataclass
class Tagger:
    """Languages, weights of word features (buckets x languages) and of moves between languages."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def word_scores(self, features: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
        """Summed feature weights of ``n`` words for each language."""
        buckets, owners = features
        return np.column_stack([np.bincount(owners, column[buckets], n) for column in self.weights.T])

    def marginals(self, scores: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability for every language, and the expected moves between languages."""
        fits = np.exp(scores - scores.max(axis=1, keepdims=True))
        moves = np.exp(self.moves)
        states, factors = chains.forward(np.ones(len(moves)), moves, fits, bounds)
        after = chains.backward(moves, fits, bounds, factors)
        return states * after, chains.move_counts(states, after, moves, fits, bounds, factors)


def _distinct_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray], int]:
    """Bounds of the texts in words, each word's kind, and the features of the kinds."""
    found = words(texts, _LETTERS)
    kinds, first, kind = np.unique(found.hashes, return_index=True, return_inverse=True)
    return found.bounds, kind, subwords(texts.data, found.starts[first], found.ends[first], GRAMS, BUCKETS), len(kinds)


def fit(texts: list[str], languages: list[str], rounds: int = 40, span: int = 24, seed: int = 5) -> Tagger:
    """Fit a tagger to texts of known language by gradient ascent on the conditional likelihood.

    The texts are cut into spans of ``span`` words, and spans of different texts are chained four by
    four, so that the transition weights are learned from sequences that change language.  Without
    any text the tagger knows no language.
    """
    names = sorted(set(languages))
    model = Tagger(names, np.zeros((BUCKETS, len(names))), np.zeros((len(names), len(names))))
    if len(names) < 2:
        return model
    bounds, kind, features, kinds = _distinct_words(next(chunks(pa.array(texts, pa.string()), 1 << 62)))
    if not len(kind):
        return model
    label = np.repeat([names.index(x) for x in languages], np.diff(bounds))
    spans = chains.cut(bounds, span)
    order = np.random.default_rng(seed).permutation(len(spans) - 1)
    lengths = np.diff(spans)[order]
    ends = np.cumsum(lengths)
    place = np.arange(ends[-1]) - np.repeat(ends - lengths, lengths) + np.repeat(spans[:-1][order], lengths)
    kind, label = kind[place], label[place]
    sequences = np.unique(np.concatenate([[0], ends[3::4], ends[-1:]]))
    seen = np.zeros_like(model.moves)
    within = np.setdiff1d(np.arange(1, len(label)), sequences)
    np.add.at(seen, (label[within - 1], label[within]), 1)
    power, move_power = np.full_like(model.weights, 1e-8), np.full_like(model.moves, 1e-8)
    buckets, owners = features
    for _ in range(rounds):
        shares, moved = model.marginals(model.word_scores(features, kinds)[kind], sequences)
        for k in range(len(names)):
            by_kind = np.bincount(kind, (label == k) - shares[:, k], kinds)
            slope = np.bincount(buckets, by_kind[owners], BUCKETS) - 0.1 * model.weights[:, k]
            power[:, k] += slope * slope
            model.weights[:, k] += 0.2 * slope / np.sqrt(power[:, k])
        slope = seen - moved - 0.1 * model.moves
        move_power += slope * slope
        model.moves += 0.2 * slope / np.sqrt(move_power)
    return model


def identify(docs: DataFrame, model: Tagger) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1) to ``docs``, which hold ``text``.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if the tagger
    knows no language.  Of equally likely languages the alphabetically first is taken.
    """
    source = docs.drop("lang_pred", "score")
    schema = StructType([*source.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    at = source.columns.index("text")

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*model.languages, UNKNOWN])
        for batch in batches:
            *rest, lettered = batch.columns
            for texts in chunks(rest[at]):
                bounds, kind, features, kinds = _distinct_words(texts)
                means = np.zeros((len(bounds) - 1, len(model.languages) + 1))
                if len(kind) and model.languages:
                    shares, _ = model.marginals(model.word_scores(features, kinds)[kind], bounds)
                    sums = np.vstack([np.zeros(len(model.languages)), np.cumsum(shares, axis=0)])[bounds]
                    means[:, :-1] = np.diff(sums, axis=0) / np.maximum(np.diff(bounds), 1)[:, None]
                best = np.where(lettered[texts.rows].to_numpy(zero_copy_only=False), means.argmax(axis=1), len(names) - 1)
                score = np.clip(means[np.arange(len(best)), best], 0, 1)
                yield pa.RecordBatch.from_arrays([*(x[texts.rows] for x in rest), names.take(pa.array(best)), pa.array(score)], schema.names)

    return source.withColumn("_lettered", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).mapInArrow(tag, schema)


def fit_on_sample(labelled: DataFrame) -> Tagger:
    """Fit a tagger to at most ``TRAIN_DOCUMENTS`` different texts of each language in ``labelled`` (text, lang)."""
    usable = labelled.select("text", "lang").dropna().where(F.length("text") <= TRAIN_CHARACTERS)
    sample = tables.sample_by_label(usable, "lang", TRAIN_DOCUMENTS).toPandas()
    return fit(sample["text"].tolist(), sample["lang"].tolist())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model fitted without the third of them that is held out."""
    docs = tables.read(spark, folder, "documents")
    held_out: Column = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_on_sample(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
