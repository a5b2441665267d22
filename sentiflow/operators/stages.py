"""Spark ML pipeline stages for the review text rules, so one saved artefact holds them all.

Each stage wraps the Column or DataFrame rules of ``sentiflow.functions`` and
``sentiflow.operators.words``; the word tables are stage parameters and are
saved with the pipeline.  The stages persist with Spark ML's default
parameter writer and reload with ``PipelineModel.load``.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.functions import text
from sentiflow.operators import words


class CleanText(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Cleaning rules of ``functions.text.clean_text``."""

    @keyword_only
    def __init__(self, inputCol: str = "text", outputCol: str = "cleaned_text"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), text.clean_text(self.getInputCol()))


class StopWordFilter(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Removes listed stop words from text and re-joins it with single spaces."""

    stopWords = Param(Params._dummy(), "stopWords", "exact, case-sensitive stop words",
                      typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol: str = "cleaned_text", outputCol: str = "processed_text",
                 stopWords: list[str] | None = None):
        super().__init__()
        self._setDefault(stopWords=[])
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return words.strip_stop_words(dataset, self.getOrDefault(self.stopWords), self.getInputCol(),
                                      self.getOutputCol())


class Tokens(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Lower-case whitespace tokens, as ``functions.text.tokenize``; null text counts as ''."""

    @keyword_only
    def __init__(self, inputCol: str = "processed_text", outputCol: str = "words"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(),
                                  text.tokenize(F.coalesce(F.col(self.getInputCol()), F.lit(""))))


class Lemmatizer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Maps tokens to lemmas with a (form, lemma) table held in the stage.

    Tokens are looked up row by row, without a shuffle; see
    ``operators.words.lemma_lookup``.  An empty table only drops empty and
    punctuation-only tokens.
    """

    forms = Param(Params._dummy(), "forms", "word forms", typeConverter=TypeConverters.toListString)
    lemmas = Param(Params._dummy(), "lemmas", "base form of each word form",
                   typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol: str = "words", outputCol: str = "lemmatized",
                 forms: list[str] | None = None, lemmas: list[str] | None = None):
        super().__init__()
        self._setDefault(forms=[], lemmas=[])
        self._set(**self._input_kwargs)

    @classmethod
    def from_table(cls, table: DataFrame, inputCol: str = "words", outputCol: str = "lemmatized",
                   limit: int = 500_000) -> "Lemmatizer":
        """A stage holding the rows of a small (form, lemma) table (size-checked)."""
        rows = table.select("form", "lemma").limit(limit + 1).collect()
        if len(rows) > limit:
            raise ValueError(f"lemma table has more than {limit} rows")
        return cls(inputCol=inputCol, outputCol=outputCol, forms=[r[0] for r in rows],
                   lemmas=[r[1] for r in rows])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        look_up = words.lemma_lookup(self.getOrDefault(self.forms), self.getOrDefault(self.lemmas))
        return dataset.withColumn(self.getOutputCol(), look_up(self.getInputCol()))


class Bigrams(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adjacent token pairs, as ``functions.text.ngrams``; null tokens count as []."""

    n = Param(Params._dummy(), "n", "tokens per term", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol: str = "lemmatized", outputCol: str = "bigrams", n: int = 2):
        super().__init__()
        self._setDefault(n=2)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        tokens = F.coalesce(F.col(self.getInputCol()), F.array().cast("array<string>"))
        return dataset.withColumn(self.getOutputCol(), text.ngrams(tokens, self.getOrDefault(self.n)))
