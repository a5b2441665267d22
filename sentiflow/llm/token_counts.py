"""Count the tokens of whole texts without keeping any.

Texts are encoded in batches of about equal bytes, whatever the number of rows, so a task's memory
doesn't depend on how long the documents are.  Long texts are cut first, at single spaces between
other characters: no piece of the vocabulary reaches over such a place, so the parts have as many
tokens as the whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm import tables

#: Characters after which a text is cut at the next safe place.
PART_CHARS = 4096
#: Characters encoded in one call.
BATCH_CHARS = 1 << 19
#: Tokens that fit a training sequence.
TOKEN_LIMIT = 4096
#: How the vocabulary writes a space.
SPACE = "▁"

_SAFE = re.compile(rf"(?<=[^\s{SPACE}]) (?=[^\s{SPACE}])")


def cut(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Parts of at least ``size`` characters that have the tokens of ``text`` between them.

    The space at a cut is left out, since the tokenizer puts one before every text.
    """
    start = 0
    while len(text) - start > size:
        space = _SAFE.search(text, start + size)
        if not space:
            break
        yield text[start:space.start()]
        start = space.end()
    yield text[start:] if start else text


def _batches(texts: Iterator[str], whole: bool) -> Iterator[tuple[list[int], list[str]]]:
    """Parts of ``texts`` with the row of each, in batches of about ``BATCH_CHARS`` characters."""
    rows, parts, chars = [], [], 0
    for row, text in enumerate(texts):
        for part in [text] if whole else cut(text):
            rows.append(row)
            parts.append(part)
            chars += len(part)
            if chars >= BATCH_CHARS:
                yield rows, parts
                rows, parts, chars = [], [], 0
    if rows:
        yield rows, parts


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` of every text in ``docs``, by the SentencePiece model at ``model``.

    Markers for the begin and end of a text aren't counted, and their names in a text are plain text.
    Null and empty texts have no bytes and no tokens; repeated rows are counted each.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        encoder = SentencePieceProcessor(model_file=model)
        pieces = map(encoder.id_to_piece, range(encoder.get_piece_size()))
        whole = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces)
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            counts = np.zeros(len(texts), np.int64)
            for rows, parts in _batches((text.as_py() for text in texts), whole):
                np.add.at(counts, rows, [len(ids) for ids in encoder.encode(parts, num_threads=1)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.cast(pc.binary_length(texts), pa.int64()), pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(lengths, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document by the vocabulary of 32,000 pieces in the folder that ``TOKENIZER_DIR`` names."""
    counted = count_tokens(tables.read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
