"""Dashboard and store reports over scored reviews.

Every report is one or two aggregations that Spark combines map-side before
the shuffle, so a product holding a third of all rows costs one partial row
per map task rather than a hot reducer.  Top-k selections use ``orderBy``
with ``limit``, which plans as a distributed top-k (``TakeOrderedAndProject``):
each task keeps only its best k rows.  Only frames whose size is bounded by k
are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.functions import display
from sentiflow.functions.ratings import period_start
from sentiflow.session import run_folder

SENTIMENTS = ("positive", "negative", "neutral")


def sentiment_count_columns(col: str = "predicted_sentiment", ignore_case: bool = False,
                            names: tuple[str, ...] = SENTIMENTS) -> list[Column]:
    """``count_if`` per sentiment word: exact match, or lower-cased when ``ignore_case``."""
    value = F.lower(F.col(col)) if ignore_case else F.col(col)
    return [F.count_if(value == F.lit(name)).alias(name) for name in names]


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def sentiment_counts(df: DataFrame, col: str = "predicted_sentiment") -> DataFrame:
    """One row per mode (``exact``, ``ignore_case``): positive, negative, neutral and total.

    Both modes come from a single scan; ``total`` counts every row.
    """
    exact = sentiment_count_columns(col, ignore_case=False, names=SENTIMENTS)
    folded = [c.alias("ci_" + name) for c, name in
              zip(sentiment_count_columns(col, ignore_case=True), SENTIMENTS)]
    totals = df.agg(*exact, *folded, F.count(F.lit(1)).alias("total"))
    modes = F.array(
        F.struct(F.lit("exact").alias("mode"), *[F.col(n).alias(n) for n in SENTIMENTS], F.col("total")),
        F.struct(F.lit("ignore_case").alias("mode"), *[F.col("ci_" + n).alias(n) for n in SENTIMENTS],
                 F.col("total")),
    )
    return totals.select(F.inline(modes))


def sentiment_distribution(df: DataFrame, col: str = "predicted_sentiment") -> DataFrame:
    """Rows per distinct value, null being one group; values are compared exactly."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("reviews"))


def product_sentiment(df: DataFrame, product: str = "asin", col: str = "predicted_sentiment",
                      nested: bool = False) -> DataFrame:
    """Per product: total rows and exact-match positive, negative and neutral counts.

    ``nested=True`` instead lists every sentiment value of the product with
    its count, as ``sentiments: array<struct<sentiment, count>>``; the first
    aggregation is per (product, sentiment), so the lists are short.
    """
    if nested:
        pairs = df.groupBy(product, col).agg(F.count(F.lit(1)).alias("count"))
        return pairs.groupBy(product).agg(
            F.sum("count").alias("total_reviews"),
            F.array_sort(F.collect_list(F.struct(F.col(col).alias("sentiment"), "count"))).alias("sentiments"))
    return df.groupBy(product).agg(F.count(F.lit(1)).alias("total_reviews"),
                                   *sentiment_count_columns(col))


def within_last(df: DataFrame, as_of: int, seconds: int = 86_400, col: str = "unixReviewTime") -> DataFrame:
    """Rows whose epoch time lies in ``[as_of - seconds, as_of]``; null times are dropped."""
    return df.filter(F.col(col).between(as_of - seconds, as_of))


def recent_product_sentiment(df: DataFrame, as_of: int, seconds: int = 86_400) -> DataFrame:
    """``product_sentiment`` of the rows dated in the trailing window."""
    return product_sentiment(within_last(df, as_of, seconds))


def rank_rows(top: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number the rows of an already limited frame from 1 in ``order``.

    The window has no partition key, which is safe only because ``top`` is
    bounded by its limit.
    """
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_groups(counts: DataFrame, k: int, count_col: str, key: str = "asin") -> DataFrame:
    """The ``k`` groups with the largest count, ties by key ascending with null first, ranked from 1."""
    order = [F.desc(count_col), F.asc_nulls_first(key)]
    return rank_rows(counts.orderBy(*order).limit(k), order)


def top_products(df: DataFrame, k: int = 3, product: str = "asin", count_name: str = "total_reviews") -> DataFrame:
    """Most reviewed products; null and '' are products of their own.  Sentiment plays no part."""
    counts = df.groupBy(product).agg(F.count(F.lit(1)).alias(count_name))
    return top_groups(counts, k, count_name, product).select("rank", product, count_name)


def top_products_live(df: DataFrame, k: int = 10, product: str = "asin", seq: str = "ingest_seq") -> DataFrame:
    """Top ``k`` non-empty products; ties go to the product whose first row arrived earlier."""
    counts = (df.filter(F.col(product).isNotNull() & (F.col(product) != ""))
              .groupBy(product)
              .agg(F.count(F.lit(1)).alias("reviews"), F.min(seq).alias("first_seq")))
    order = [F.desc("reviews"), F.asc("first_seq")]
    return rank_rows(counts.orderBy(*order).limit(k), order).select("rank", product, "reviews")


def top_product_details(df: DataFrame, k: int = 3, product: str = "asin",
                        col: str = "predicted_sentiment") -> DataFrame:
    """Sentiment breakdown and shares of the ``k`` most reviewed products, in one scan."""
    top = top_groups(product_sentiment(df, product, col), k, "total_reviews", product)
    shares = [display.share_pct(name, "total_reviews").alias(name + "_pct") for name in SENTIMENTS]
    return top.select("rank", product, "total_reviews", *SENTIMENTS, *shares)


def reviews_of_top_products(df: DataFrame, k: int = 3, product: str = "asin") -> DataFrame:
    """Every row of the ``k`` most reviewed products (a null top product matches null).

    The top frame holds k rows, so broadcasting it is bounded; the semi join
    streams the store without a shuffle.
    """
    top = top_products(df, k, product).select(F.col(product).alias("_top"))
    return df.join(F.broadcast(top), F.col(product).eqNullSafe(F.col("_top")), "left_semi")


def product_sentiment_scores(df: DataFrame, k: int = 3, product: str = "asin",
                             col: str = "predicted_sentiment", polarity: str = "polarity") -> DataFrame:
    """Top products with (positive - negative) / total and the mean non-null polarity."""
    counts = df.groupBy(product).agg(
        F.count(F.lit(1)).alias("total_reviews"),
        *sentiment_count_columns(col, names=("positive", "negative")),
        F.avg(polarity).alias("mean_polarity"))
    top = top_groups(counts, k, "total_reviews", product)
    return top.select("rank", product, "total_reviews",
                      ((F.col("positive") - F.col("negative")) / F.col("total_reviews")).alias("score"),
                      "mean_polarity")


def product_sentiment_trend(df: DataFrame, k: int = 3, period: str = "month", product: str = "asin",
                            col: str = "predicted_sentiment", time_col: str = "unixReviewTime") -> DataFrame:
    """Reviews and sentiment per calendar period (UTC) of the ``k`` most reviewed products.

    The top products are chosen from narrow per-(product, period) counts (a
    null period still counts towards the product's total); the k-row top frame
    is then broadcast as a semi join, which Catalyst applies before the
    per-period aggregation.
    """
    by_period = (df.withColumn("_period", period_start(time_col, period))
                 .groupBy(product, "_period")
                 .agg(F.count(F.lit(1)).alias("reviews"), *sentiment_count_columns(col)))
    totals = by_period.groupBy(product).agg(F.sum("reviews").alias("total_reviews"))
    top = top_groups(totals, k, "total_reviews", product).select(F.col(product).alias("_top"))
    picked = by_period.join(F.broadcast(top), F.col(product).eqNullSafe(F.col("_top")), "left_semi")
    return (picked.filter(F.col("_period").isNotNull())
            .select(F.col("_period").alias(period), product, "reviews", *SENTIMENTS))


def arrival_positions(df: DataFrame, order_col: str | list[str] = "ingest_seq", name: str = "pos") -> DataFrame:
    """Add the 0-based position of each row in ``order_col`` order, computed in parallel.

    Rows are range-partitioned on the order columns, sorted within each
    partition and written once to the shared folder with their partition and
    their index in it.  Counts and positions both come from that one copy, so
    they always agree.  Only one small row per partition is combined; no
    single task sees the whole table.  Select the needed columns first: all of
    ``df`` is written.
    """
    cols = [order_col] if isinstance(order_col, str) else list(order_col)
    path = run_folder(df.sparkSession, "positions")
    (df.repartitionByRange(*cols).sortWithinPartitions(*cols)
     .withColumn("_part", F.spark_partition_id())
     .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
     .write.parquet(path))
    placed = df.sparkSession.read.parquet(path)
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_start"))
    # One row per partition, so the offsets frame is bounded by the partition count.
    return (placed.join(F.broadcast(starts), "_part")
            .withColumn(name, F.coalesce(F.col("_start"), F.lit(0)) + F.col("_local"))
            .drop("_part", "_local", "_start"))


def rows_at(df: DataFrame, positions: list[int], order_col: str = "ingest_seq") -> DataFrame:
    """The rows of ``df`` at the few 0-based ``positions`` in ``order_col`` order, with that position as ``_pos``.

    Only the order column is sorted; the rows themselves are fetched by a
    filter on its values, which Parquet can prune with.  Its values must be unique.
    """
    placed = arrival_positions(df.select(order_col), order_col, "_pos").filter(F.col("_pos").isin(positions)).collect()
    keys = df.sparkSession.createDataFrame([(r[order_col], r["_pos"]) for r in placed],
                                           f"_key {df.schema[order_col].dataType.simpleString()}, _pos bigint")
    chosen = df.filter(F.col(order_col).isin([r[order_col] for r in placed]))
    return chosen.join(F.broadcast(keys), F.col(order_col) == F.col("_key")).drop("_key")


# Pages this deep or shallower are cut with a distributed top-k; deeper ones use positions.
TOP_K_PAGE_LIMIT = 10_000


def page(df: DataFrame, n: int = 1, per_page: int = 10, order_col: str = "ingest_seq") -> DataFrame:
    """Rows of page ``n`` (from 1) in ``order_col`` order, with their position 1..per_page."""
    if n < 1:
        raise ValueError(f"page must be at least 1, got {n}")
    first = (n - 1) * per_page
    if first + per_page <= TOP_K_PAGE_LIMIT:
        rows = df.orderBy(order_col).offset(first).limit(per_page)
        return rows.withColumn("position", F.row_number().over(Window.orderBy(order_col)))
    placed = rows_at(df, list(range(first, first + per_page)), order_col)
    return placed.withColumn("position", (F.col("_pos") - first + 1).cast("int")).drop("_pos")


def page_info(df: DataFrame, n: int = 1, per_page: int = 10, col: str = "predicted_sentiment",
              reach: int = 2) -> DataFrame:
    """Header of page ``n``: totals, page count, links to pages within ``reach`` and exact sentiment counts."""
    if n < 1:
        raise ValueError(f"page must be at least 1, got {n}")
    totals = df.agg(F.count(F.lit(1)).alias("total_reviews"), *sentiment_count_columns(col))
    pages = F.ceil(F.col("total_reviews") / F.lit(per_page)).cast("bigint")
    lo = F.greatest(F.lit(n - reach), F.lit(1)).cast("int")
    hi = F.least(F.col("total_pages"), F.lit(n + reach)).cast("int")
    return (totals.withColumn("total_pages", pages)
            .withColumn("nearby_pages",
                        F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>")))
            .select(F.lit(n).cast("int").alias("page"), "total_reviews", "total_pages", "nearby_pages",
                    *SENTIMENTS))


SORTABLE_COLUMNS = ("reviewerID", "asin", "reviewText", "predicted_sentiment", "polarity")


def sort_page(page_rows: DataFrame, column: str, order_col: str = "ingest_seq") -> DataFrame:
    """Re-order one page ascending by ``column`` (nulls first, ties by arrival) and renumber it."""
    if column not in SORTABLE_COLUMNS:
        raise ValueError(f"cannot sort by {column!r}; choose one of {SORTABLE_COLUMNS}")
    order = [F.asc_nulls_first(column), F.asc(order_col)]
    return page_rows.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def preview(df: DataFrame, n: int = 3, order_col: str = "ingest_seq") -> DataFrame:
    """The first ``n`` rows in arrival order."""
    return df.orderBy(order_col).limit(n)


def review_feed(df: DataFrame, cursor: int, keep: int = 10, order_col: str = "ingest_seq") -> DataFrame:
    """The live feed after poll ``cursor``: polls ``max(0, cursor-keep+1)..cursor``, latest in slot 1.

    Poll ``j`` shows the row at position ``j mod N`` of the arrival order, so
    the feed wraps around.  ``N`` comes from a count (Parquet answers it from
    file footers).  Positions near the start are cut with a distributed top-k;
    deeper ones use the parallel position index.  The polls form a frame of
    at most ``keep`` rows, broadcast onto the positioned rows.
    """
    if cursor < 0:
        raise ValueError(f"cursor must be at least 0, got {cursor}")
    spark = df.sparkSession
    n = df.count()
    wanted = [(j, j % n) for j in range(max(0, cursor - keep + 1), cursor + 1)] if n else []
    polls = spark.createDataFrame(wanted, "poll long, _pos long")
    deepest = max((p for _, p in wanted), default=0)
    if deepest < TOP_K_PAGE_LIMIT:
        head = df.orderBy(order_col).limit(deepest + 1)
        placed = head.withColumn("_pos", F.row_number().over(Window.orderBy(order_col)) - 1)
    else:
        placed = rows_at(df, sorted({p for _, p in wanted}), order_col)
    shown = placed.join(F.broadcast(polls), "_pos")
    return shown.select(
        (F.lit(cursor) - F.col("poll") + 1).cast("int").alias("slot"),
        display.or_na("asin").alias("asin"),
        display.or_na("reviewerID").alias("reviewerID"),
        display.feed_text("reviewText").alias("text"),
        display.feed_sentiment("predicted_sentiment").alias("sentiment"),
    )
