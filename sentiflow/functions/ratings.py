"""Ratings, labels, training text, review dates and timestamps as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three-way sentiment names used for training labels.
POSITIVE, NEUTRAL, NEGATIVE, UNKNOWN = "Positive", "Neutral", "Negative", "Unknown"



def _epoch() -> Column:
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rating_to_int(overall: Column | str) -> Column:
    """Star rating truncated toward zero; text that is not a number gives null.

    Going through double first accepts both ``5`` and ``"5.0"``; ANSI casts
    would raise on ``"5.0" -> int``, so ``try_cast`` is used.
    """
    return _col(overall).try_cast("double").try_cast("int")


def rating_sentiment(rating: Column | str) -> Column:
    """Label of a whole-star rating: null Unknown, 3 Neutral, above 3 Positive, else Negative."""
    r = _col(rating)
    return (F.when(r.isNull(), F.lit(UNKNOWN))
            .when(r == 3, F.lit(NEUTRAL))
            .when(r > 3, F.lit(POSITIVE))
            .otherwise(F.lit(NEGATIVE)))


def rating_label(overall: Column | str) -> Column:
    """``rating_sentiment(rating_to_int(overall))``."""
    return rating_sentiment(rating_to_int(overall))


def training_text(review_text: Column | str = "reviewText", summary: Column | str = "summary",
                  missing: str = "Missing", sep: str = "") -> Column:
    """Body followed by summary with no separator; a null body counts as ``missing``."""
    return F.concat_ws(sep, F.coalesce(_col(review_text), F.lit(missing)), _col(summary))


def epoch_to_utc(epoch_seconds: Column | str) -> Column:
    """Epoch seconds as a UTC wall-clock ``timestamp_ntz``, whatever the session time zone."""
    return F.timestamp_add("SECOND", _col(epoch_seconds), _epoch())


def timestamp_to_utc(ts: Column | str) -> Column:
    """A ``timestamp`` (an instant) as its UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), _epoch())


def review_date_parts(review_time: Column | str = "reviewTime") -> dict[str, Column]:
    """Month, day and year text of a ``MM d, yyyy`` date, plus the real date when well formed.

    Padding is kept: the part before the first comma is split at single spaces,
    empty pieces included; the year is the trimmed text after the first comma.
    """
    rt = _col(review_time)
    by_comma = F.split(rt, ",")
    head = F.split(F.get(by_comma, 0), " ")
    well_formed = rt.rlike(r"^[0-9]{1,2} [0-9]{1,2}, [0-9]{4}$")
    return {
        "month": F.get(head, 0),
        "day": F.get(head, 1),
        "year": F.trim(F.get(by_comma, 1)),
        "review_date": F.when(well_formed, F.try_to_date(rt, "M d, yyyy")),
    }


def _utc_text(moment: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` of a timestamp without zone; a cast leaves the session zone out of it."""
    return F.replace(F.substring(moment.cast("string"), 1, 19), F.lit(" "), F.lit("T"))


def iso_timestamp(stored: Column | str = "timestamp", epoch: Column | str = "unixReviewTime") -> Column:
    """Readable UTC time of a stored review.

    A stored timestamp wins and is written ``yyyy-MM-ddTHH:mm:ss`` with
    ``.ffffff`` only when it has a fraction of a second; otherwise the review
    epoch is written with a ``+00:00`` suffix; otherwise null.
    """
    ts = _col(stored)
    micros = F.unix_micros(ts)
    frac = F.pmod(micros, F.lit(1_000_000))
    stored_text = F.concat(
        _utc_text(timestamp_to_utc(ts)),
        F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit("")),
    )
    epoch_text = F.concat(_utc_text(epoch_to_utc(_col(epoch))), F.lit("+00:00"))
    return F.when(ts.isNotNull(), stored_text).otherwise(epoch_text)


def period_start(epoch_seconds: Column | str, period: str = "month") -> Column:
    """First day (as a date) of the UTC day, week (Monday) or month holding the epoch second."""
    unit = {"day": "DAY", "week": "WEEK", "month": "MONTH"}[period]
    return F.date_trunc(unit, epoch_to_utc(epoch_seconds)).cast("date")
