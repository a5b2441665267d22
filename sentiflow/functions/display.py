"""How the dashboards render stored values, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def polarity_band(polarity: Column | str = "polarity") -> Column:
    """``positive`` above 0, ``negative`` below 0, ``neutral`` otherwise (0 and null)."""
    p = _col(polarity)
    return F.when(p > 0, "positive").when(p < 0, "negative").otherwise("neutral")


def polarity_label(polarity: Column | str = "polarity") -> Column:
    """Two-decimal text, halves away from zero, ``-`` kept for any value below zero; null ``N/A``."""
    p = _col(polarity)
    magnitude = F.format_string("%.2f", F.round(F.abs(p), 2))
    return (F.when(p.isNull(), F.lit("N/A"))
            .otherwise(F.concat(F.when(p < 0, F.lit("-")).otherwise(F.lit("")), magnitude)))


def or_na(value: Column | str) -> Column:
    """``N/A`` for null or empty text."""
    v = _col(value)
    return F.when(v.isNull() | (v == ""), F.lit("N/A")).otherwise(v)


def feed_text(text: Column | str, width: int = 100) -> Column:
    """First ``width`` code points followed by ``...``; ``N/A`` for null or empty text."""
    t = _col(text)
    return F.when(t.isNull() | (t == ""), F.lit("N/A")).otherwise(F.concat(F.substring(t, 1, width), F.lit("...")))


def feed_sentiment(sentiment: Column | str) -> Column:
    """Stored sentiment, ``neutral`` when null or empty."""
    s = _col(sentiment)
    return F.when(s.isNull() | (s == ""), F.lit("neutral")).otherwise(s)


def share_pct(count: Column | str, total: Column | str) -> Column:
    """100 x count / total rounded half up to one decimal; null for a zero total."""
    return F.round(F.try_divide(_col(count) * F.lit(100.0), _col(total)), 1)
