"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Each value is replaced by another of the same format: a keyed Feistel network
permutes all values of a format, so equal values get equal pseudonyms in every
document, different ones stay different, and only the key tells them back.
Values are validated first; what isn't valid stays as it is.

=========  ====================================  =================================
kind       valid if                              kept
=========  ====================================  =================================
payment    13 to 19 digits, Luhn checksum        separators, a valid checksum
phone      ``+`` country code and 7 digits or    country code, separators
           more, or ``(ddd) ddd-dddd``
SSN        ``ddd-dd-dddd``, issued ranges        separators
IPv4       four numbers up to 255                the same
date       ISO, ``dd.mm.yyyy``, ``dd/mm/yyyy``,  format; a day of 1800 to 2199
           in 1800 to 2199
e-mail     a local part and a dotted domain      domain; letters, digits in place
=========  ====================================  =================================

All of it is Spark's own functions on one row: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Days in 400 years, as the product that the Feistel halves need.
DAYS = (189, 773)
FIRST_DAY = "1800-01-01"

DATE = r"\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4}"
SSN = r"\d{3}-\d{2}-\d{4}"
IPV4 = r"(?:\d{1,3}\.){3}\d{1,3}"
PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,5}(?:[ .-]?\d{2,5}){1,3}|\(\d{3}\) ?\d{3}-\d{4}"
PAYMENT = r"\d(?:[ -]?\d){12,18}"
EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
#: A match starts and ends where its characters do, so no text is read twice.
ANY = rf"(?<![A-Za-z0-9._%+-]){EMAIL}|(?<![\d.+-])(?:{DATE}|{SSN}|{IPV4})(?![\d-]|\.\d)|(?<!\d)(?:{PHONE}|{PAYMENT})(?!\d)"


def _digest(key: str, i: Column, half: Column) -> Column:
    return F.sha2(F.concat(F.lit(f"{key}|"), i.cast("string"), F.lit("|"), half.cast("string")).cast("binary"), 512)


def _feistel(left: Column, right: Column, mix) -> Column:
    """struct(l, r) after an even number of rounds ``l, r = r, mix(l, r, i)``."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(left.alias("l"), right.alias("r")),
                       lambda s, i: F.struct(s["r"].alias("l"), mix(s["l"], s["r"], i).alias("r")))


def permuted_number(value: Column, sizes: tuple[int, int], key: str) -> Column:
    """A keyed permutation of 0 to ``sizes[0] * sizes[1] - 1``."""
    def mix(half, other, i):
        size = F.when(i % 2 == 1, F.lit(sizes[0])).otherwise(F.lit(sizes[1])).cast("long")
        return F.pmod(half + F.conv(F.substring(_digest(key, i, other), 1, 14), 16, 10).cast("long"), size)

    both = _feistel(F.floor(value / sizes[1]).cast("long"), F.pmod(value, F.lit(sizes[1])).cast("long"), mix)
    return F.transform(F.array(both), lambda s: s["l"] * sizes[1] + s["r"])[0]


def permuted_text(value: Column, key: str) -> Column:
    """A keyed permutation of all texts with digits, lower-case and upper-case
    letters in the same places; other characters stay. One alone is shifted by
    the key."""
    def mix(half, other, i):
        def shifted(c, at, stream):
            by = F.conv(F.substring(stream, F.pmod(at, F.lit(64)) * 2 + 1, F.lit(2)), 16, 10).cast("int")
            turn = lambda first, n: F.char(F.pmod(F.ascii(c) - ord(first) + by, F.lit(n)) + ord(first))
            return (F.when(c.between("0", "9"), turn("0", 10)).when(c.between("a", "z"), turn("a", 26))
                    .when(c.between("A", "Z"), turn("A", 26)).otherwise(c))

        return F.transform(F.array(_digest(key, i, other)), lambda stream: F.array_join(
            F.transform(F.split(half, ""), lambda c, at: shifted(c, at, stream)), ""))[0]

    cut = F.floor(F.length(value) / 2).cast("int")
    both = _feistel(F.substring(value, F.lit(1), cut), F.substring(value, cut + 1, F.length(value)), mix)
    return F.transform(F.array(both), lambda s: F.concat(s["l"], s["r"]))[0]


def _luhn(digits: Column) -> Column:
    """Luhn sum modulo 10 of digits of which the last is the check digit."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, at: F.when(at % 2 == 0, c.cast("int")).otherwise(
        F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), c.cast("int") + 1)))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10


def _in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits``, one after the other."""
    step = F.aggregate(
        F.split(value, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")),
        lambda s, c: F.when(c.between("0", "9"), F.struct(F.concat(s["out"], F.substring(digits, s["at"], F.lit(1))).alias("out"), (s["at"] + 1).alias("at")))
        .otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["at"].alias("at"))))
    return F.transform(F.array(step), lambda s: s["out"])[0]


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed a single time."""
    return F.transform(F.array(value), use)[0]


def _payment(v: Column, key: str) -> Column:
    """The whole run of digits, or else its first part between separators that
    is a payment number: an expiry date or a code may stand beside it."""
    digits = lambda part: F.regexp_replace(part, "[ -]", "")

    def renumbered(part):
        body = _once(digits(part), lambda d: permuted_text(F.substring(d, F.lit(1), F.length(d) - 1), f"{key}|payment"))
        return _once(body, lambda b: _in_format(part, F.concat(b, F.pmod(10 - _luhn(F.concat(b, F.lit("0"))), F.lit(10)).cast("string"))))

    def part(groups):
        n = F.size(groups)
        text = lambda start, length: F.array_join(F.slice(groups, start, length), "")
        parts = F.flatten(F.transform(F.sequence(F.lit(1), n), lambda i: F.transform(F.sequence(n, i, F.lit(-1)), lambda j: F.struct(
            text(F.lit(1), i - 1).alias("before"), text(i, j - i + 1).alias("number"), text(j + 1, n - j).alias("after")))))
        return F.get(F.filter(parts, lambda p: _once(digits(p["number"]), lambda d: (F.length(d) >= 13) & (_luhn(d) == 0))), F.lit(0))

    whole = F.when(_luhn(digits(v)) == 0, F.struct(F.lit("").alias("before"), v.alias("number"), F.lit("").alias("after")))
    found = F.coalesce(whole, _once(F.regexp_extract_all(v, F.lit(r"[ -]?\d+"), 0), part))
    return _once(found, lambda p: F.when(p.isNull(), v).otherwise(F.concat(p["before"], renumbered(p["number"]), p["after"])))


def _date(v: Column, key: str) -> Column:
    def moved(form):
        day = F.datediff(F.try_to_date(v, form), F.lit(FIRST_DAY).cast("date"))
        new = _once(day, lambda d: F.when(d.between(0, DAYS[0] * DAYS[1] - 1), F.date_format(
            F.date_add(F.lit(FIRST_DAY).cast("date"), permuted_number(d, DAYS, f"{key}|date").cast("int")), form)))
        return F.coalesce(new, v)

    return F.when(v.contains("-"), moved("yyyy-MM-dd")).when(v.contains("/"), moved("dd/MM/yyyy")).otherwise(moved("dd.MM.yyyy"))


def _ipv4(v: Column, key: str) -> Column:
    number = F.aggregate(F.split(v, r"\."), F.lit(0).cast("long"), lambda a, p: a * 256 + p.cast("long"))
    new = _once(permuted_number(number, (65536, 65536), f"{key}|ipv4"), lambda n: F.concat_ws(
        ".", *[F.shiftrightunsigned(n, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)]))
    return F.when(F.forall(F.split(v, r"\."), lambda p: p.cast("int") <= 255), new).otherwise(v)


def pseudonym(v: Column, key: str) -> Column:
    """The pseudonym of one matched value, or the value if it isn't valid."""
    at = F.instr(v, "@")
    country = F.regexp_extract(v, r"^\+\d{1,3}[ .-]?", 0)
    return (
        F.when(at > 0, F.concat(permuted_text(F.substring(v, F.lit(1), at - 1), f"{key}|email"), F.substring(v, at, F.length(v))))
        .when(v.rlike(f"^(?:{DATE})$"), _date(v, key))
        .when(v.rlike(f"^{SSN}$"), F.when(v.rlike(r"^(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)"), _digits(v, f"{key}|ssn")).otherwise(v))
        .when(v.rlike(f"^{IPV4}$"), _ipv4(v, key))
        .when(v.rlike(r"^[+(]"), F.when(F.length(F.regexp_replace(v, r"^\+\d{1,3}[ .-]|\D", "")) >= 7, F.concat(
            country, _digits(F.substring(v, F.length(country) + 1, F.length(v)), f"{key}|phone"))).otherwise(v))
        .otherwise(_payment(v, key))
    )


def _digits(v: Column, key: str) -> Column:
    return _once(permuted_text(F.regexp_replace(v, r"\D", ""), key), lambda d: _in_format(v, d))


def pseudonymise(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """The documents with every personal value in ``column`` replaced by its
    pseudonym. Null and empty texts, repeated rows and other columns stay."""
    text = F.col(f"`{column}`")
    parts = F.split(text, ANY)
    found = F.transform(F.regexp_extract_all(text, F.lit(ANY), 0), lambda v: pseudonym(v, key))
    new = F.when(text.rlike(ANY), F.array_join(F.zip_with(parts, found, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")).otherwise(text)
    return docs.withColumn(column, new)
