"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Each value found is turned into numbers with a fixed range each (digits,
letters, bytes of an address, days), and a keyed Feistel network permutes them
within their ranges.  The pseudonym has the format of the original, different
originals get different pseudonyms, and equal ones stay equal in all documents.
Check digits and calendar days stay valid.  Long numbers without a valid check
digit, such as order numbers and time stamps, are no accounts and stay.

Everything is a Spark SQL expression; texts without a finding are left as they are.
"""

from __future__ import annotations

from datetime import date
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

ROUNDS = 8
KEY_SETTING = "spark.patentlens.pseudonymKey"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: What is looked for, in this order at each place of the text.
KINDS = {
    "mail": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "address": rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)",
    "date": r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\d/-])",
    "phone": r"(?<![\d+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\d)|(?<!\d)\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-])",
    "identity": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "account": r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\d)",
}
#: All but mail addresses begin with a digit, a plus or a parenthesis, which is quick to rule out.
ANY = f"{KINDS['mail']}|(?=[\\d+(])(?:{'|'.join(p for k, p in KINDS.items() if k != 'mail')})"
#: Days are permuted within spans of this many, a square number, counted from a first day.
SIDE, FIRST_DAY = 216, "1920-01-01"
#: Days from the first of the first whole span to the last of the last, from year 1 to 9999.
WHOLE_SPANS = (-((date(1920, 1, 1) - date.min).days // SIDE**2) * SIDE**2, ((date.max - date(1920, 1, 1)).days + 1) // SIDE**2 * SIDE**2 - 1)
DATE_FORMATS = {r"\d{4}-.*": "yyyy-MM-dd", r".*\..*": "dd.MM.yyyy", r".*/.*": "MM/dd/yyyy"}


def _with(value: Column, use) -> Column:
    """Evaluate ``value`` once and use it several times."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def permuted(values: Column, ranges: Column, key: str) -> Column:
    """Permute an array of numbers, each below its range; a range of 0 keeps the number.

    In each round one half of the array is shifted by a keyed hash of the other.
    """
    def turn(state: Column, number: Column, ranges: Column) -> Column:
        moves = lambda i: (i < F.size(ranges) / 2) == (number % 2 == 0)
        still = F.array_join(F.filter(state, lambda v, i: ~moves(i)).cast("array<string>"), ",")
        digest = F.sha2(F.concat_ws("|", F.lit(key), number.cast("string"), F.array_join(ranges.cast("array<string>"), ","), still), 256)
        return _with(digest, lambda d: F.transform(state, lambda v, i: F.when(
            moves(i) & (F.get(ranges, i) > 0),
            F.pmod(v + F.conv(F.substring(d, i * 5 % 58 + 1, F.lit(6)), 16, 10).cast("int"), F.get(ranges, i))).otherwise(v)))
    return _with(ranges, lambda r: F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), values, lambda state, number: turn(state, number, r)))


def _signs(text: Column, key: str) -> Column:
    """Permute digits among digits and letters among letters; other signs stay."""
    codes = F.transform(F.split(text, ""), lambda c: F.ascii(c))
    first = lambda c: F.when(c.between(48, 57), 48).when(c.between(65, 90), 65).when(c.between(97, 122), 97).otherwise(0)
    size = lambda c: F.when(c.between(48, 57), 10).when(c.between(65, 90) | c.between(97, 122), 26).otherwise(0)
    moved = lambda all_codes: F.zip_with(permuted(F.transform(all_codes, lambda c: c - first(c)), F.transform(all_codes, size), key),
                                         all_codes, lambda v, c: F.char(v + first(c)))
    return F.when(F.length(text) > 0, F.array_join(_with(codes, moved), "")).otherwise("")


def _check_digit(digits: Column) -> Column:
    """The digit that makes a number pass the mod-10 test of card numbers."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: _with(d.cast("int") * F.when(i % 2 == 0, 2).otherwise(1), lambda x: x - F.when(x > 9, 9).otherwise(0)))
    return F.pmod(-F.aggregate(values, F.lit(0), lambda a, b: a + b), F.lit(10))


def _account(value: Column, key: str) -> Column:
    """Permute all digits but the last and add their check digit; no valid check digit, no change."""
    check = lambda c: _check_digit(F.regexp_replace(c, r"\D", "")).cast("string")
    body = F.substring(value, F.lit(1), F.length(value) - 1)
    return F.when(F.right(value, F.lit(1)) == check(body), _with(_signs(body, key), lambda new: F.concat(new, check(new)))).otherwise(value)


def _address(value: Column, key: str) -> Column:
    return F.array_join(permuted(F.split(value, r"\.").cast("array<int>"), F.array_repeat(F.lit(256), 4), key).cast("array<string>"), ".")


def _date(value: Column, key: str) -> Column:
    """Another day within the same span of about 128 years.

    No real date, no change; nor for the first and last few years of the calendar,
    whose spans are cut off.
    """
    out = value
    for pattern, layout in DATE_FORMATS.items():
        days = F.datediff(F.try_to_timestamp(value, F.lit(layout)), F.lit(FIRST_DAY))
        span, rest = F.floor(days / SIDE**2), F.pmod(days, F.lit(SIDE**2))
        new = _with(permuted(F.array((rest / SIDE).cast("int"), rest % SIDE), F.array_repeat(F.lit(SIDE), 2), key),
                    lambda v: F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), (span * SIDE**2 + F.get(v, F.lit(0)) * SIDE + F.get(v, F.lit(1))).cast("int")), layout))
        out = F.when(value.rlike(f"^{pattern}$"), F.coalesce(F.when(days.between(*WHOLE_SPANS), new), value)).otherwise(out)
    return out


def pseudonym(value: Column, key: str) -> Column:
    """Pseudonym of one value found by ``KINDS``."""
    kind = lambda name: value.rlike(f"^(?:{KINDS[name]})$")
    domain, country = F.regexp_extract(value, "@.*$", 0), F.regexp_extract(value, r"^(\+\d{1,3}(?=\D))?", 0)
    return (F.when(kind("mail"), F.concat(_signs(F.regexp_extract(value, "^[^@]*", 0), key), domain))
            .when(kind("address"), _address(value, key))
            .when(kind("date"), _date(value, key))
            .when(kind("phone"), F.concat(country, _signs(F.substring(value, F.length(country) + 1, F.length(value)), key)))
            .when(kind("identity"), _signs(value, key))
            .otherwise(_account(value, key)))


def pseudonymised(text: Column, key: str) -> Column:
    """The text with every personal value replaced by its pseudonym."""
    found = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda v: pseudonym(v, key))
    parts = F.zip_with(F.split(text, ANY, -1), found, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    return F.when(text.rlike(ANY), F.array_join(parts, "")).otherwise(text)


def pseudonymise_documents(docs: DataFrame, key: str | None = None) -> DataFrame:
    """All rows and columns of ``docs``, with personal values in ``text`` replaced.

    ``key`` defaults to the session's ``spark.patentlens.pseudonymKey``.  Without that
    setting, the session draws a secret key and keeps it, so equal values stay
    linked until it ends and nobody can undo the pseudonyms.
    Accounts and cards (numbers that pass the mod-10 test), telephone and
    identity numbers, network addresses, mail addresses (the part before the @)
    and calendar dates are replaced.
    Texts keep their length; null and empty texts stay as they are.
    """
    session = docs.sparkSession.conf
    if not key and not session.get(KEY_SETTING, None):
        session.set(KEY_SETTING, token_hex(16))
    key = key or session.get(KEY_SETTING)
    return docs.withColumn("text", pseudonymised(F.col("text"), key))


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with pseudonyms in its text."""
    return pseudonymise_documents(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
