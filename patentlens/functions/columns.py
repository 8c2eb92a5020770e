"""Column expressions shared by the jobs.

All helpers build JVM-side expressions (no Python UDFs), are safe under ANSI
mode (no division by zero, no out-of-range array access) and return NULL
where a value is undefined.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default keyword phrases of the study's technology domain (internal
# combustion engines); a patent whose title or abstract names one of them is
# in the keyword universe K.
DEFAULT_KEYWORDS = [
    "combustion engine", "fuel injection", "spark plug", "glow plug",
    "ignition timing", "valve timing", "exhaust gas recirculation",
    "catalytic converter", "intake manifold", "cylinder head", "piston ring",
    "knock sensor", "camshaft", "crankshaft", "turbocharger", "diesel",
]

# Words that would tell a debate which technology domain the patents come from.
DEFAULT_BANNED_TOKENS = ["combustion", "engine", "fuel", "hybrid", "turbo", "cylinder", "piston", "injection", "ignition",
                         "valve", "EGR", "ICE", "EV", "vehicle", "autonomous"]

# The five debate personas, in their canonical spelling.
PERSONAS = ["Technology", "Application", "User", "Ecosystem", "BusinessModel"]


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove surrounding white space of any kind (not only blanks)."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def clean_cited_id(c) -> Column:
    """Cited patent id: surrounding white space and leading zeros removed."""
    return F.regexp_replace(strip_ws(c), r"^0+", "")


def strip_leading_zeros(c) -> Column:
    """Main-group text with leading zeros removed ('041' -> '41', '0' -> '0')."""
    return F.regexp_replace(col_(c), r"^0+(?=.)", "")


def safe_div(num, den) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def ratio_or_zero(num, den) -> Column:
    """num / den, 0 when den is 0 (precision, recall and F1 convention)."""
    return F.coalesce(safe_div(num, den), F.lit(0.0))


def haldane_dor(tp, tn, fp, fn) -> Column:
    """Diagnostic odds ratio with the Haldane +0.5 correction."""
    return ((col_(tp) + 0.5) * (col_(tn) + 0.5)) / ((col_(fp) + 0.5) * (col_(fn) + 0.5))


def f1(precision, recall) -> Column:
    p, r = col_(precision), col_(recall)
    return ratio_or_zero(2 * p * r, p + r)


def binary_entropy(p) -> Column:
    """-p log2 p - (1-p) log2 (1-p); 0 at p = 0 or 1; NULL outside [0, 1]."""
    p = col_(p).cast("double")
    inner = -(p * F.log2(p)) - (1 - p) * F.log2(1 - p)
    return (F.when(p.isNull() | (p < 0) | (p > 1), F.lit(None).cast("double"))
            .when((p == 0) | (p == 1), F.lit(0.0))
            .otherwise(inner))


def t_two_sided_p(t, df) -> Column:
    """Two-sided Student t p-value for an integer number of degrees of freedom.

    Uses the finite series of the t distribution function for integer df:
    with theta = atan(|t| / sqrt(df)), odd df give
    A = (2/pi)(theta + sin(theta) * sum_k a_k cos^(2k-1) theta) and even df
    give A = sin(theta) * sum_k b_k cos^(2k) theta; p = 1 - A.
    """
    t = col_(t).cast("double")
    nu = col_(df).cast("int")
    theta = F.atan(F.abs(t) / F.sqrt(nu.cast("double")))
    c2 = F.pow(F.cos(theta), 2)
    # even df: terms b_0 = 1, b_k = b_{k-1} (2k-1)/(2k) cos^2, k = 1 .. df/2 - 1
    even_sum = F.aggregate(
        F.sequence(F.lit(1), F.greatest(nu / 2 - 1, F.lit(1)).cast("int")),
        F.struct(F.lit(1.0).alias("s"), F.lit(1.0).alias("term")),
        lambda acc, k: F.when(
            k <= nu / 2 - 1,
            F.struct((acc["s"] + acc["term"] * (2 * k - 1) / (2 * k) * c2).alias("s"),
                     (acc["term"] * (2 * k - 1) / (2 * k) * c2).alias("term")),
        ).otherwise(acc),
        lambda acc: acc["s"],
    )
    # odd df: a_1 = cos, a_k = a_{k-1} (2k-2)/(2k-1) cos^2, k = 2 .. (df-1)/2
    odd_sum = F.aggregate(
        F.sequence(F.lit(2), F.greatest(((nu - 1) / 2).cast("int"), F.lit(2))),
        F.struct(F.cos(theta).alias("s"), F.cos(theta).alias("term")),
        lambda acc, k: F.when(
            k <= (nu - 1) / 2,
            F.struct((acc["s"] + acc["term"] * (2 * k - 2) / (2 * k - 1) * c2).alias("s"),
                     (acc["term"] * (2 * k - 2) / (2 * k - 1) * c2).alias("term")),
        ).otherwise(acc),
        lambda acc: acc["s"],
    )
    a_even = F.sin(theta) * even_sum
    a_odd = F.when(nu == 1, 2 / math.pi * theta).otherwise(
        2 / math.pi * (theta + F.sin(theta) * odd_sum))
    a = F.when(nu % 2 == 0, a_even).otherwise(a_odd)
    p = F.least(F.greatest(1 - a, F.lit(0.0)), F.lit(1.0))
    return F.when(t.isNull() | nu.isNull() | (nu < 1), F.lit(None).cast("double")).otherwise(p)


def binomial_upper_tail(wins, n) -> Column:
    """P(X >= wins) for X ~ Binomial(n, 1/2), summed exactly term by term."""
    w, n = col_(wins).cast("int"), col_(n).cast("int")
    terms = F.aggregate(
        F.sequence(F.lit(0), n),
        F.struct(F.lit(0.0).alias("s"), F.pow(F.lit(0.5), n).alias("term")),
        lambda acc, i: F.struct(
            (acc["s"] + F.when(i >= w, acc["term"]).otherwise(0.0)).alias("s"),
            (acc["term"] * (n - i) / (i + 1)).alias("term")),
        lambda acc: acc["s"],
    )
    return F.when(w <= 0, F.lit(1.0)).when(w > n, F.lit(0.0)).otherwise(F.least(terms, F.lit(1.0)))


def phrase_regex(phrase: str) -> str:
    """Java regex for a whole-word phrase, ignoring case.

    Words must be consecutive, separated by any white space, and the phrase
    must be bounded by non-letters or the ends of the text.
    """
    words = [re.escape(w) for w in phrase.strip().split()]
    return r"(?i)(?<!\p{L})" + r"\s+".join(words) + r"(?!\p{L})"


def contains_phrase(text, phrase: str) -> Column:
    """True when the phrase occurs in text; NULL text matches nothing."""
    return F.coalesce(col_(text).rlike(phrase_regex(phrase)), F.lit(False))


def count_phrase(text, phrase: str) -> Column:
    """Number of (non-overlapping) occurrences; 0 for NULL text."""
    return F.coalesce(F.regexp_count(col_(text), F.lit(phrase_regex(phrase))), F.lit(0))


def field_tokens(fields, strict: bool = False) -> Column:
    """Distinct technology-field codes of a comma-separated list.

    Default: tokens are trimmed, kept only when made of one or two ASCII
    digits and left-padded to two digits ('8' -> '08').  Strict: tokens kept
    exactly as written, empty ones dropped.  NULL input gives an empty array.
    """
    parts = F.split(F.coalesce(col_(fields), F.lit("")), ",")
    if strict:
        kept = F.filter(parts, lambda t: t != "")
    else:
        trimmed = F.transform(parts, lambda t: F.regexp_replace(t, r"^\s+|\s+$", ""))
        digits = F.filter(trimmed, lambda t: t.rlike(r"^[0-9]{1,2}$"))
        kept = F.transform(digits, lambda t: F.lpad(t, 2, "0"))
    return F.array_distinct(kept)


def subset_size(config) -> Column:
    """Number of debate variables in a '+'-joined subset label (BIBLIO_ONLY = 0)."""
    c = col_(config)
    return F.when(c == "BIBLIO_ONLY", F.lit(0)).otherwise(F.size(F.split(c, r"\+")))
