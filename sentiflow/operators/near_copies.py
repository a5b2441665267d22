"""Find texts that are nearly equal to an earlier one: an exact set-similarity join.

Two sets of terms are near copies when the terms in both make up at least a given share of the terms
in either.  The join works in four steps:

1. Equal sets become one, so a text posted a thousand times is compared once.
2. Each set lists its rarest terms first.  Near copies must share one of the first few, so only sets
   on the same short list meet.
3. A long list belongs to a common term.  There each set is compared with the list's earliest set,
   which settles groups of copies, since only the earliest near copy is asked for.  Sets that stay
   open are listed again by two shared terms instead of one, then by three.
4. What meets on a short list and has a fitting size and position is compared by its marks, 128 bits
   that each tell whether an odd number of terms fall to them.  Sets can't differ in more bits than
   terms, so nearly all chance meetings end here and only the rest is compared in full.

A set is known by its earliest text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.session import written

#: Sets on one list that are compared pair by pair.
LONGEST_LIST = 200
#: Shared terms by which long lists are split at most.
MOST_SHARED_TERMS = 3
#: Terms found in more than one text of so many are sorted by their frequency, the others by hash alone.
FREQUENT_SHARE = 50_000


def _least_shared(size: Column, similarity: float) -> Column:
    """The least number of terms that a set of ``size`` has in common with a near copy."""
    return F.ceil(size * similarity - 1e-9).cast("int")


def term_sets(texts: DataFrame, order: str, terms: str) -> DataFrame:
    """Rows of ``texts`` that have terms, with ``found`` (their hashed distinct terms, rarest first), and ``set_id``."""
    # Rows without terms go after the write: a filter before it would work out every text's terms again.
    hashed = written(texts.select(order, F.array_distinct(F.transform(terms, lambda term: F.xxhash64(term))).alias("found")), "term-sets").where(
        F.size("found") > 0)
    least = hashed.count() // FREQUENT_SHARE
    # A text holds a limited number of terms, and each of these is in one text of FREQUENT_SHARE: a bounded table.
    frequent = hashed.select(F.explode("found").alias("term")).groupBy("term").agg(F.count("*").alias("n")).where(F.col("n") > max(least, 1))
    weighed = (hashed.select(order, F.explode("found").alias("term")).join(F.broadcast(frequent), "term", "left")
               .groupBy(order).agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("found")))
    return weighed.select(order, F.col("found.term").alias("found")).withColumn("set_id", F.md5(F.array_join(F.col("found").cast("array<string>"), ",")))


def _marks(found: str, half: int) -> Column:
    """64 bits, each telling whether an odd number of the ``found`` terms of this ``half`` fall to it."""
    def flipped(bits: Column, term: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), term.bitwiseAND(F.lit(63).cast("long")).cast("int"))
        return F.when(term.bitwiseAND(F.lit(64).cast("long")) == 64 * half, bits.bitwiseXOR(bit)).otherwise(bits)

    return F.aggregate(found, F.lit(0).cast("long"), flipped)


def _listed(open_sets: DataFrame, sets: DataFrame, shared: int, similarity: float) -> DataFrame:
    """One row for each further term by which a set is listed: ``path`` names the terms so far, ``at`` the last one's place."""
    last = F.least(F.size("found"), F.size("found") - _least_shared(F.size("found"), similarity) + shared)
    rows = open_sets.join(sets, "first").select(
        "path", "first", "seeks", "marks", "more_marks", F.size("found").alias("size"), F.col("at").alias("before"),
        F.posexplode(F.slice("found", F.col("at") + 2, F.greatest(last - F.col("at") - 1, F.lit(0)))).alias("step", "term"))
    return rows.select(F.xxhash64("path", "term").alias("path"), "first", "seeks", "marks", "more_marks", "size",
                       (F.col("before") + F.col("step") + 1).alias("at"))


def _met(short: DataFrame, shared: int, similarity: float) -> DataFrame:
    """Pairs (first, other) of sets on the same list whose sizes, places and marks allow for near copies."""
    mine, theirs = short.where("seeks").alias("a"), short.alias("b")
    total = F.col("a.size") + F.col("b.size")
    together = F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at")) + shared - 1
    needed = _least_shared(total / (1 + similarity), similarity)
    apart = sum(F.bit_count(F.col(f"a.{x}").bitwiseXOR(F.col(f"b.{x}"))) for x in ("marks", "more_marks"))
    fitting = (F.col("b.first") < F.col("a.first")) & (together >= needed) & (apart <= total - 2 * needed)
    return mine.join(theirs, (F.col("a.path") == F.col("b.path")) & fitting).select(F.col("a.first").alias("first"), F.col("b.first").alias("other"))


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``pairs`` (first, other) whose whole sets are near copies, with their ``similarity``."""
    both = (pairs.distinct().join(sets.select("first", "found"), "first")
            .join(sets.select(F.col("first").alias("other"), F.col("found").alias("theirs")), "other"))
    common = F.size(F.array_intersect("found", "theirs"))
    share = common / (F.size("found") + F.size("theirs") - common)
    return both.select("first", "other", share.alias("similarity")).where(F.col("similarity") >= similarity)


def earlier_near_copies(texts: DataFrame, key: str, order: str, terms: str, similarity: float = 0.8,
                        longest_list: int = LONGEST_LIST) -> DataFrame:
    """``key``, ``copy_of`` and ``similarity`` of each text that has an earlier near copy; ``copy_of`` is the earliest.

    ``order`` must be unique and sortable; ``terms`` is an array, whose repeats count once.  Texts
    with null or no terms take no part.  Terms are told apart by 64-bit hashes.
    """
    rows = written(term_sets(texts, order, terms), "ordered-sets")
    distinct = rows.groupBy("set_id").agg(F.min(order).alias("first"), F.first("found").alias("found"))
    sets = written(distinct.select("set_id", "first", "found", _marks("found", 0).alias("marks"), _marks("found", 1).alias("more_marks")), "distinct-sets")
    # A set of n terms is near another one only if n * similarity leaves room for a difference.
    open_sets = sets.where(_least_shared(F.size("found") + 1, similarity) <= F.size("found")).select(
        F.lit(0).cast("long").alias("path"), "first", F.lit(True).alias("seeks"), F.lit(-1).alias("at"))
    near = None
    for shared in range(1, MOST_SHARED_TERMS + 1):
        listed = written(_listed(open_sets, sets, shared, similarity), "term-lists")
        lists = listed.groupBy("path").agg(F.count("*").alias("n"), F.min("first").alias("head"), F.max("seeks").alias("sought")).where("n > 1 and sought")
        placed = written(listed.join(lists.hint("merge"), "path").drop("sought"), "shared-lists")
        final = shared == MOST_SHARED_TERMS
        short = (placed if final else placed.where(F.col("n") <= longest_list)).drop("n", "head")
        found = written(_confirmed(_met(short, shared, similarity), sets, similarity), "near-copies")
        near = found if near is None else near.unionByName(found)
        if final:
            break
        long = placed.where(F.col("n") > longest_list)
        if long.isEmpty():
            break
        led = long.where("seeks and first != head").select("first", F.col("head").alias("other"))
        settled = written(_confirmed(led, sets, similarity), "near-heads")
        near = near.unionByName(settled)
        # Nothing on a list is earlier than its head, so sets near the head seek no further there.
        done = settled.select("first", F.col("other").alias("head"), F.lit(False).alias("still"))
        open_sets = long.join(done, ["first", "head"], "left").select(
            "path", "first", (F.col("seeks") & (F.col("first") != F.col("head")) & F.coalesce("still", F.lit(True))).alias("seeks"), "at")
    best = near.groupBy("first").agg(F.min(F.struct("other", "similarity")).alias("best"))
    earliest = written(sets.join(best, "first", "left").select(
        "set_id", F.coalesce("best.other", "first").alias("earliest"), F.coalesce("best.similarity", F.lit(1.0)).alias("similarity")), "earliest-copies")
    copies = rows.select(order, "set_id").join(earliest.hint("merge"), "set_id").where(F.col("earliest") < F.col(order))
    names = texts.select(F.col(order).alias("earliest"), F.col(key).alias("copy_of"))
    return copies.join(texts.select(order, key), order).join(names, "earliest").select(key, "copy_of", "similarity")
