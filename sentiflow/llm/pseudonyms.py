"""Replace personal data by pseudonyms of the same format with keyed Feistel permutations.

A permutation maps each value to exactly one other of its format: card numbers to card numbers with a
right check digit, dates to dates, addresses to addresses.  Equal values get equal pseudonyms in all
documents, so records stay linked, and without the key nobody can lead them back.  Everything is a
built-in Spark expression on the text column.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm import tables

#: Session setting that holds the secret key; without it each run draws its own.
KEY_SETTING = "sentiflow.pseudonym.key"
ROUNDS = 6

#: Forms of personal data: mail addresses, card or account numbers, phone numbers, social security
#: numbers, IPv4 addresses, dates, and credentials (access keys, passwords, tokens).
EMAIL = r"(?:(?<![A-Za-z0-9._%+\-])|\G)[A-Za-z0-9._%+\-]++@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)+"
CARD = r"(?<![\d.])\d(?:[ \-]?\d){12,18}(?![\d])"
#: International numbers, in groups of 3, 3 and 4 digits or any other.
WORLD_PHONE = (r"\+\d{1,3}[ \-]?(?:\(\d{3}\)|\d{3})[ \-]?\d{3}[ \-]?\d{4}(?!\d)"
               r"|\+(?=(?:\D{0,2}\d){8})\d{1,3}(?:[ .\-]?\(\d{1,4}\))?(?:[ .\-]?\d{1,4}){2,5}(?!\d)")
#: National numbers: an area code and 3 and 4 digits, or a leading 0 and at least 8 more digits.
HOME_PHONE = (r"(?<![\d.+\-])(?:1[ .\-])?(?:\(\d{3}\)[ .\-]?|\d{3}[ .\-])\d{3}[ .\-]\d{4}(?![\d\-])"
              r"|(?<![\d.,+\-/:])(?!000|\d{4}(?:[ \-]\d{4}){3}(?!\d))(?=\(?0(?:\D{0,2}\d){8})(?:\(0\d{1,4}\) ?|0\d{1,4}[ \-/])\d{2,8}(?:[ \-]\d{2,4}){0,3}(?!\d)")
PHONE = f"{WORLD_PHONE}|{HOME_PHONE}"
SOCIAL = r"(?<![\d\-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d\-])"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
ISO_DATE = r"(?<![\d\-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d\-])"
_DAY, _MONTH = r"(?:0?[1-9]|[12]\d|3[01])", r"(?:0?[1-9]|1[0-2])"
#: Day, month and year, or month, day and year.
LOCAL_DATE = r"(?<![\d/.\-])(?:" + "|".join(
    f"{first}{mark}{second}{mark}" for mark in ("/", r"\.", "-") for first, second in ((_DAY, _MONTH), (_MONTH, _DAY))) + r")(?:19|20)\d\d(?![\d/\-]|\.\d)"
DATE = f"{ISO_DATE}|{LOCAL_DATE}"
#: What a credential is called, up to its first character.
NAMED = r"""(?i:passw(?:or)?d|passphrase|pwd|secret|token|(?:api|access|private|secret)[_ \-]?key)["']?\s{0,3}[=:]\s{0,3}"""
CREDENTIAL = f"""AKIA[0-9A-Z]{{16}}|{NAMED}(?:"[^"]+|'[^']+|[^\\s"']+(?<![.,;:)]))"""
ANY = "|".join((CREDENTIAL, EMAIL, DATE, SOCIAL, PHONE, ADDRESS, CARD))

#: Calling codes of one or two digits; all others have three.
CALLING_CODE = r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"

#: Dates from 1900 to 2099: their number is 17 x 4297.
FIRST_DAY = "1900-01-01"
DAYS = (17, 4297)


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _digest(key: str, turn: Column, value: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), value.cast("string")).cast("binary"), 256)


def permute_pair(high: Column, low: Column, sizes: tuple[int, int], key: str) -> Column:
    """Permute pairs of numbers below ``sizes``: each turn adds to one a keyed hash of the other."""
    def turn(pair: Column, at: Column) -> Column:
        def moved(value: Column, other: Column, size: int) -> Column:
            return (value + F.conv(F.substring(_digest(key, at, other), 1, 12), 16, 10).cast("long")) % size
        return F.when(at % 2 == 0, F.struct(pair["high"].alias("high"), moved(pair["low"], pair["high"], sizes[1]).alias("low"))).otherwise(
            F.struct(moved(pair["high"], pair["low"], sizes[0]).alias("high"), pair["low"].alias("low")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(high.cast("long").alias("high"), low.cast("long").alias("low")), turn)


def permute_text(value: Column, key: str) -> Column:
    """Permute strings of one pattern: digits stay digits, letters keep their case, the rest stands still."""
    def shifted(text: Column, digest: Column) -> Column:
        def char(c: Column, at: Column) -> Column:
            step = F.conv(F.substring(digest, (at % 32) * 2 + 1, F.lit(2)), 16, 10).cast("int")
            def turned(first: str, size: int) -> Column:
                return F.char((F.ascii(c) - ord(first) + step) % size + ord(first))
            return (F.when(c.between("0", "9"), turned("0", 10)).when(c.between("a", "z"), turned("a", 26))
                    .when(c.between("A", "Z"), turned("A", 26)).otherwise(c))
        return F.when(text == "", text).otherwise(F.array_join(F.transform(F.split(text, ""), char), ""))

    half = (F.length(value) / 2).cast("int")
    halves = F.struct(F.substring(value, F.lit(1), half).alias("a"), F.substring(value, half + 1, F.length(value)).alias("b"))
    ended = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, lambda pair, at: F.struct(
        pair["b"].alias("a"), shifted(pair["a"], _digest(key, at, pair["b"])).alias("b")))
    return _bind(ended, lambda pair: F.concat(pair["a"], pair["b"]))


def check_digit(body: Column) -> Column:
    """The last digit of a card number (Luhn) that begins with ``body``."""
    doubled = F.transform(F.split(F.reverse(body), ""), lambda c, at: _bind(
        c.cast("int") * F.when(at % 2 == 0, 2).otherwise(1), lambda d: d - F.when(d > 9, 9).otherwise(0)))
    return ((10 - F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10) % 10).cast("string")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order by ``digits``."""
    return _bind(digits, lambda d: F.array_join(F.transform(F.split(value, ""), lambda c, at: F.when(
        c.between("0", "9"), F.substring(d, F.length(_digits(F.substring(value, F.lit(1), at + 1))), F.lit(1))).otherwise(c)), ""))


def _phone(value: Column, key: str) -> Column:
    """Calling code, or the 0 or 1 before an area code, stay, so a number has one pseudonym with and without them."""
    digits = _digits(value)
    code = F.when(value.startswith("+"), F.regexp_extract(digits, f"^(?:{CALLING_CODE})", 0)).otherwise(F.regexp_extract(digits, r"^(?:0|1(?=\d{10}$))", 0))
    return _refill(value, _bind(code, lambda c: F.concat(c, permute_text(F.substring(digits, F.length(c) + 1, F.length(digits)), key))))


def _social(value: Column, key: str) -> Column:
    """Valid numbers lead to valid ones: areas 001 to 899 without 666, groups from 01, serials from 0001."""
    part = F.transform(F.split(value, "-"), lambda x: x.cast("int"))
    area = part[0] - F.when(part[0] > 666, 2).otherwise(1)
    return _bind(permute_pair(area, (part[1] - 1) * 9999 + part[2] - 1, (898, 99 * 9999), key), lambda p: F.concat_ws(
        "-", F.lpad((p["high"] + F.when(p["high"] >= 665, 2).otherwise(1)).cast("string"), 3, "0"),
        F.lpad((F.floor(p["low"] / 9999) + 1).cast("string"), 2, "0"), F.lpad((p["low"] % 9999 + 1).cast("string"), 4, "0")))


def _date(value: Column, key: str) -> Column:
    """Null where the date doesn't exist.  03/04/1985 is read as 3 April, 03/14/1985 as 14 March."""
    part = F.split(value, r"[/.\-]")
    iso, month_first = F.length(part[0]) == 4, part[1].cast("int") > 12
    day_text, month_text = (F.lpad(F.when(month_first, x).otherwise(y), 2, "0") for x, y in ((part[1], part[0]), (part[0], part[1])))
    day = F.datediff(F.try_to_date(F.when(iso, value).otherwise(F.concat_ws("-", part[2], month_text, day_text)), "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date"))
    moved = permute_pair(F.floor(day / DAYS[1]), day % DAYS[1], DAYS, key)

    def spelled(new: Column) -> Column:
        def number(text: Column) -> Column:
            return F.when(F.length(value) == 10, text).otherwise(text.cast("int").cast("string"))
        year, month, day = (F.split(new, "-")[k] for k in range(3))
        mark = F.substring(_bind(value, lambda v: F.regexp_replace(v, r"\d", "")), 1, 1)
        return F.when(iso, new).when(month_first, F.concat(number(month), mark, number(day), mark, year)).otherwise(
            F.concat(number(day), mark, number(month), mark, year))

    return F.when(day.isNotNull(), _bind(_bind(moved, lambda p: F.date_format(
        F.date_add(F.lit(FIRST_DAY).cast("date"), (p["high"] * DAYS[1] + p["low"]).cast("int")), "yyyy-MM-dd")), spelled))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one piece of personal data, whose kind shows in its form; a credential's name stays."""
    name = F.regexp_extract(found, f"""^{NAMED}["']?""", 0)
    return _bind(name, lambda n: F.concat(n, _bind(F.substring(found, F.length(n) + 1, F.length(found)), lambda value: _replaced(value, n != "", key))))


def _replaced(value: Column, credential: Column, key: str) -> Column:
    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    digits = _digits(value)
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    card = _refill(value, F.when(check_digit(body) == F.substring(digits, -1, 1), _bind(permute_text(body, key), lambda b: F.concat(b, check_digit(b))))
                   .otherwise(permute_text(digits, key)))
    part = F.split(value, r"\.")
    address = _bind(permute_pair(part[0].cast("int") * 256 + part[1].cast("int"), part[2].cast("int") * 256 + part[3].cast("int"), (65536, 65536), key),
                    lambda p: F.concat_ws(".", *((F.floor(x / 256) if top else x % 256).cast("string") for x in (p["high"], p["low"]) for top in (True, False))))
    mail = F.concat(permute_text(F.substring_index(value, "@", 1), key), F.lit("@"), F.substring_index(value, "@", -1))
    return (F.when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), permute_text(F.substring(value, 5, 1 << 20), key)))
            .when(credential, permute_text(value, key))
            .when(whole(EMAIL), mail).when(whole(DATE), F.coalesce(_date(value, key), value)).when(whole(SOCIAL), _social(value, key))
            .when(whole(PHONE), _phone(value, key)).when(whole(ADDRESS), address).when(whole(CARD), card)
            .otherwise(permute_text(value, key)))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace all personal data in ``text`` of ``docs`` and add ``n_replaced``; other columns stay.

    Numbers of 13 to 19 digits keep a right check digit where they have one.  Dates that don't exist
    stay.  Null text stays null, with nothing replaced.
    """
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    swapped = F.array_join(F.flatten(F.zip_with(
        F.split("text", ANY, -1), F.transform(found, lambda value: pseudonym(value, key)),
        lambda between, value: F.array(between, F.coalesce(value, F.lit(""))))), "")
    marked = docs.withColumn("n_replaced", F.coalesce(F.when(F.col("text").isNotNull(), F.size(found)), F.lit(0)).cast("long"))
    return marked.withColumn("text", F.when(F.col("n_replaced") > 0, swapped).otherwise(F.col("text")))


def session_key(spark: SparkSession) -> str:
    """The key of the session setting, or a new random one."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    return pseudonymise(tables.read(spark, folder, "documents"), session_key(spark)).select("doc_id", "text", "n_replaced")
