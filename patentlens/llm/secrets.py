"""Secrets in texts: known forms, and strings that pass a battery of randomness tests.

Known forms are assignments to names such as ``password``, access keys and long
hexadecimal strings.  Any other long unbroken string is a candidate.  Its
encoding is inferred from its signs, and three tests ask whether it looks drawn
at random from that alphabet: a chi-squared test of uniform use, a runs test
about the middle of the alphabet and the correlation of neighbours.  Their
p-values are combined by Fisher's method.  A string that stays plausible as
random is reported only if ordinary text of its length would hardly repeat so
few signs; these second p-values go through the Benjamini-Hochberg procedure
within the document, so longer strings need less luck and many candidates more.

Everything is a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {"assign": ASSIGNED, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
MIN_ASSIGNED = 6
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"
#: Encodings by the signs they use, the size of the alphabet, and how often two
#: signs of ordinary strings over it agree.
ENCODINGS = (("^[0-9]+$", "0123456789", 0.2), ("^[0-9a-f]+$", "0123456789abcdef", 0.12), ("^[0-9A-F]+$", "0123456789ABCDEF", 0.12),
             ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.066))
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
MIN_RANDOM_P, FALSE_DISCOVERIES = 0.001, 0.01
SPAN = "struct<start:int,kind:int,until:int,value:string>"


def _with(value: Column, use) -> Column:
    """Evaluate ``value`` once and use it several times."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spans(text: Column, pattern: str, kind: int, valid=lambda match: F.lit(True)) -> Column:
    """Place of every match, from the lengths of the matches and of the text between them."""
    nothing = F.array().cast(f"array<{SPAN}>")

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("until"), pair["match"].alias("value"))
        return F.struct(end.alias("at"), F.when(valid(pair["match"]), F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))
    pairs = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
                       lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    found = F.aggregate(F.filter(pairs, lambda p: p["match"].isNotNull()),
                        F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), found).otherwise(nothing)


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution, by an exponential approximation."""
    upper = F.exp(-0.3842 * z * z - 0.7640 * F.abs(z) - 0.6964)
    return F.when(z >= 0, upper).otherwise(1 - upper)


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b.cast("double"))


def randomness(value: Column) -> Column:
    """Two p-values of a string: ``random`` that of random signs, ``text`` that of ordinary text.

    A low ``random`` speaks against a random string, a low ``text`` against an
    ordinary one.
    """
    alphabet, agree = F.lit(BASE64), F.lit(0.066)
    for pattern, signs, share in reversed(ENCODINGS):
        alphabet, agree = F.when(value.rlike(pattern), signs).otherwise(alphabet), F.when(value.rlike(pattern), share).otherwise(agree)
    plain = F.translate(F.regexp_replace(value, "=+$", ""), "-_", "+/")

    def coded(v: Column) -> Column:
        codes = F.transform(F.split(v["plain"], ""), lambda c: F.position(c, v["alphabet"]))
        return F.struct(codes.alias("codes"), F.length(v["alphabet"]).alias("k"), F.length(v["plain"]).alias("n"), v["agree"].alias("agree"))

    def counted(v: Column) -> Column:
        codes, k = v["codes"], v["k"]
        uses = F.transform(F.sequence(F.lit(1), k), lambda s: F.size(F.filter(codes, lambda c: c == s)))
        neighbours = F.zip_with(codes, F.slice(codes, 2, v["n"]), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        neighbours = F.filter(neighbours, lambda p: p["b"].isNotNull())
        middle = (k + 1) / 2
        return F.struct(
            v["n"].cast("double").alias("n"), k.cast("double").alias("k"), v["agree"].alias("agree"),
            _sum(F.transform(uses, lambda u: u.cast("double") * u)).alias("squares"),
            _sum(F.transform(neighbours, lambda p: ((p["a"] > middle) != (p["b"] > middle)).cast("int"))).alias("changes"),
            _sum(F.transform(neighbours, lambda p: (p["a"] - middle) * (p["b"] - middle))).alias("products"))

    def tested(v: Column) -> Column:
        n, k = v["n"], v["k"]
        uniform = (v["squares"] * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        runs = (2 * v["changes"] - (n - 1)) / F.sqrt(n - 1)
        serial = v["products"] * 12 / (k * k - 1) / F.sqrt(n - 1)
        pairs = (v["squares"] - n) / 2
        surplus = 2 * (F.sqrt(pairs + 0.375) - F.sqrt(n * (n - 1) / 2 * v["agree"] + 0.375))
        half = -sum(F.log(F.least(F.lit(1.0), F.greatest(F.lit(1e-300), 2 * _tail(F.abs(z))))) for z in (uniform, runs, serial))
        return F.struct(_with(half, lambda h: F.exp(-h) * (1 + h + h * h / 2)).alias("random"), _tail(-surplus).alias("text"))
    return _with(_with(_with(F.struct(plain.alias("plain"), alphabet.alias("alphabet"), agree.alias("agree")), coded), counted), tested)


def _discoveries(candidates: Column) -> Column:
    """Candidates that look random and pass the Benjamini-Hochberg procedure."""
    def passed(tested: Column) -> Column:
        ordered = F.array_sort(F.transform(tested, lambda t: t["p"]["text"]))
        limit = F.array_max(F.transform(ordered, lambda p, i: F.when(p <= (i + 1) * FALSE_DISCOVERIES / F.size(tested), p)))
        return _with(limit, lambda most: F.transform(F.filter(tested, lambda t: (t["p"]["text"] <= most) & (t["p"]["random"] >= MIN_RANDOM_P)), lambda t: t["span"]))
    return _with(F.transform(candidates, lambda c: F.struct(c.alias("span"), randomness(c["value"]).alias("p"))), passed)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every row of ``docs``: doc_id, base and extra.

    ``base`` holds the known forms in the order of their start, ``extra`` the
    strings that the randomness tests add and that touch none of those.  Each
    entry has start, kind (index into assign, access, hex, random), until and
    value; places count characters.  A null text counts as empty.  Repeated
    rows and ids are searched one by one, other columns are left out.
    """
    text = F.col("text")
    assigned = lambda m: F.length(F.regexp_extract(m, ASSIGNED, 1)) >= MIN_ASSIGNED
    known = [_spans(text, p, i, assigned if k == "assign" else lambda m: F.lit(True)) for i, (k, p) in enumerate(KINDS.items())]
    out = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    out = out.select("doc_id", F.sort_array(F.concat(*known)).alias("base"), _spans(text, CANDIDATE, len(KINDS)).alias("candidates"))
    apart = F.filter("candidates", lambda c: ~F.exists("base", lambda b: (b["start"] < c["until"]) & (c["start"] < b["until"])))
    out = out.withColumn("candidates", apart)
    return out.select("doc_id", "base", F.when(F.size("candidates") > 0, _discoveries(F.col("candidates"))).otherwise(F.col("candidates")).alias("extra"))


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, [*KINDS, "random"]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["until"].cast("string"))), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Number of known secrets of every document by kind, and the places of all secrets."""
    out = find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return out.select("doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)], F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
                      _written(F.sort_array(F.concat("base", "extra"))).alias("spans"), F.size("extra").cast("long").alias("n_random"))
