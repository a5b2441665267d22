"""Alert as soon as the latest reviews of a product turn negative.

Spark's state store keeps the latest few reviews of every product between micro-batches, so only
products with new reviews are touched, and the checkpoint restores the state after a stop.  Alerts are
appended to a Parquet folder whose log makes every batch count once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sentiflow.operators.reports import SENTIMENTS

ALERT_SCHEMA = "_id string, asin string, ingest_seq bigint, first_seq bigint"
_STATE_SCHEMA = "seqs array<bigint>, negative array<boolean>"


def alerts_among(negative: np.ndarray, old: int, watched: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of a product's reviews raise an alert, and the first negative one behind each.

    ``negative`` tells of each review in order whether it is; the first ``old`` were seen before and
    raise nothing.  A review raises an alert if fewer than ``least`` of the latest ``watched`` were
    negative before it and ``least`` are after it.
    """
    counts = np.concatenate([[0], np.cumsum(negative)])
    at = np.arange(old, len(negative))
    before = counts[at] - counts[np.maximum(at - watched, 0)]
    after = counts[at + 1] - counts[np.maximum(at + 1 - watched, 0)]
    raised = at[(before < least) & (after >= least)]
    return raised, np.flatnonzero(negative)[counts[raised + 1] - least]


def _watcher(watched: int, least: int) -> Callable:
    def watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(frames)).sort_values("ingest_seq")
        seqs, flags = state.get if state.exists else ([], [])
        every = np.concatenate([np.array(seqs, np.int64), new["ingest_seq"].to_numpy(np.int64)])
        negative = np.concatenate([np.array(flags, bool), new["negative"].to_numpy(bool)])
        raised, first = alerts_among(negative, len(seqs), watched, least)
        state.update((every[-watched:].tolist(), negative[-watched:].tolist()))
        yield pd.DataFrame({"_id": new["_id"].to_numpy()[raised - len(seqs)], "asin": key[0], "ingest_seq": every[raised], "first_seq": every[first]})

    return watch


def negative_alerts(stream: DataFrame, watched: int = 10, least: int = 3) -> DataFrame:
    """Alerts of a stream of stored reviews: the review that raised each, and the first of the negative ones.

    Reviews without a product or without a sentiment class are passed over.  The stream must bring
    reviews in arrival order; within a micro-batch they are sorted, so it doesn't matter how it is cut.
    """
    sentiment = F.lower("predicted_sentiment")
    rows = stream.where((F.col("asin") != "") & sentiment.isin(*SENTIMENTS)).select(
        "_id", "asin", "ingest_seq", (sentiment == "negative").alias("negative"))
    return rows.groupBy("asin").applyInPandasWithState(
        _watcher(watched, least), ALERT_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def start_negative_alerts(stream: DataFrame, output: str, checkpoint: str, watched: int = 10, least: int = 3,
                          available_now: bool = False, interval: str = "2 seconds") -> StreamingQuery:
    """Append alerts to the Parquet folder ``output`` while the stream runs."""
    writer = (negative_alerts(stream, watched, least).writeStream.outputMode("append").format("parquet")
              .option("path", output).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
