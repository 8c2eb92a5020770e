"""Quality verdicts by hashed n-gram likelihood, beside plain text rules.

Two multinomials over hashed n-grams are counted: one over trusted documents,
one over the whole corpus.  A document's score is the mean log ratio of the two
over its n-grams, so length plays no part, and it is kept if the score reaches
a threshold.  Tokens are runs of letters and digits and runs of other signs;
single tokens and pairs of neighbours count, so the order of words matters too.

A few insults hardly move that mean, so toxic documents are found by their most
telling token instead: a third count, over documents labelled toxic, gives each
token a ratio of its own, and labelled documents left out of the count set the
ratio from which a token speaks against a document.

Everything runs inside the JVM; the table of log ratios has a fixed number of
entries whatever the corpus.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from patentlens.llm.worktables import WorkTables

BLANKS = r"[\x20\x09-\x0D]+"
BUCKETS = 1 << 16
#: Mean log ratio from which a document passes; ordinary prose lies near zero.
THRESHOLD = -0.25
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
#: Added to both counts of a token, so that tokens of few toxic documents say little.
TOXIC_SMOOTHING = 3
#: Share of the clean documents left out of the count that must pass as not toxic.
CLEAN_SHARE = 0.995


def _total(numbers: Column, kind: str) -> Column:
    return F.aggregate(numbers, F.lit(0).cast(kind), lambda a, b: a + b)


def _with(value: Column, use) -> Column:
    """Evaluate ``value`` once and use it several times."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(grams: Column) -> Column:
    """Words inside three-word windows that occur twice or more, from the windows' hashes."""
    ordered = F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    pairs = lambda o: F.zip_with(F.slice(o, 2, F.size(grams)), o, lambda b, a: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    places = lambda o: F.array_sort(F.array_distinct(F.flatten(F.filter(pairs(o), lambda p: p.isNotNull()))))
    gaps = lambda p: F.zip_with(p, F.slice(p, 2, F.size(grams)), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
    covered = _with(_with(ordered, places), lambda p: _total(gaps(p), "long"))
    return F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0).cast("long")).otherwise(covered)


def _tokens(text: Column) -> Column:
    """Hash of every token."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"), F.lit(0)), lambda t: F.xxhash64(t))


def _buckets(tokens: Column) -> Column:
    """Bucket of every token and of every pair of neighbours."""
    bucket = lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int")
    count = F.greatest(F.size(tokens) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(tokens, 1, count), F.slice(tokens, 2, count), lambda a, b: bucket(F.xxhash64(a, b)))
    return F.concat(F.transform(tokens, bucket), pairs)


def log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log ratio of each bucket's count in trusted documents to the count expected from the corpus.

    One is added to both counts, so rare buckets say little.
    The corpus side counts every document, the other side every trusted one.
    ``trusted`` has a column doc_id; without any trusted document all ratios are zero.
    """
    known = trusted.select("doc_id").where("doc_id is not null").distinct().withColumn("trusted", F.lit(True))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(known, "doc_id", "left")
            .select("trusted", _tokens(F.col("text")).alias("tokens"))
            .select("trusted", F.explode(_buckets(F.col("tokens"))).alias("bucket"))
            .groupBy("bucket").agg(F.count("*"), F.count("trusted")).collect())
    counts = {bucket: (n, t) for bucket, n, t in rows}
    total, total_trusted = (sum(c[i] for c in counts.values()) for i in (0, 1))
    if not total_trusted:
        return [0.0] * BUCKETS
    return [round(log((t + 1) / (n * total_trusted / total + 1)), 5) for n, t in (counts.get(b, (0, 0)) for b in range(BUCKETS))]


def toxic_tokens(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row, whose array ``telling`` has the hashes of tokens that mark a document as toxic.

    Half of the labelled documents are counted, each token once a document.  A
    token is telling if its log ratio of toxic documents to the number expected
    is above the highest one of nearly all clean documents of the other half.
    ``labels`` has doc_id and toxic (0 or 1); without toxic or clean documents
    no token is telling.
    """
    work = WorkTables(docs.sparkSession, "toxic-tokens")
    known = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .withColumn("counted", F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0))
    tokens = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(known), "doc_id")
              .select("doc_id", "toxic", "counted", F.explode(F.array_distinct(_tokens(F.col("text")))).alias("token")))
    counts = work.write("counts", tokens.where("counted").groupBy("token").agg(F.count("*").alias("n"), F.sum("toxic").alias("t")))
    share = F.lit(counts.agg(F.sum("t") / F.sum("n")).first()[0]).cast("double")
    ratio = F.log((F.col("t") + TOXIC_SMOOTHING) / (F.col("n") * share + TOXIC_SMOOTHING))
    ratios = counts.select("token", ratio.alias("ratio")).where("ratio > 0")
    highest = (tokens.where("not counted and toxic = 0").join(ratios, "token", "left")
               .groupBy("doc_id").agg(F.max(F.coalesce("ratio", F.lit(0.0))).alias("highest")))
    limit = F.lit(highest.agg(F.percentile_approx("highest", CLEAN_SHARE)).first()[0]).cast("double")
    telling = work.write("telling", ratios.where(F.col("ratio") > limit).agg(F.collect_list("token").alias("telling")))
    work.drop("counts")
    return telling


def quality_verdicts(docs: DataFrame, trusted: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Measures and verdict for every row of ``docs``.

    Returns doc (a struct of all columns of ``docs``, so no name can clash),
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, toxic, score,
    base_failed and kept.  A document fails the base rules with fewer than 50 words
    or with more than half of its words in repeated three-word windows; it is
    kept if it passes them, its score reaches the threshold and it has no token
    that ``labels`` show to be toxic (see ``toxic_tokens``).  A null or
    empty text has no words and fails.  Repeated rows and ids are judged one by
    one; a repeated id is trusted in all its rows.
    """
    ratios = F.split(F.lit(",".join(map(str, log_ratios(docs, trusted)))), ",").cast("array<double>")
    text = F.col("text")
    words = F.filter(F.split(text, BLANKS), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    last = F.size("words") - 3
    grams = F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                                          lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))))
    buckets = F.col("buckets")
    out = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    out = out.withColumns({"words": words, "lines": lines, "tokens": _tokens(text)}).withColumn("buckets", _buckets(F.col("tokens"))).withColumn("grams", F.coalesce(grams, F.array().cast("array<bigint>")))
    if labels is None:
        out = out.withColumn("toxic", F.lit(False))
    else:
        out = out.crossJoin(F.broadcast(toxic_tokens(docs, labels))).withColumn("toxic", F.arrays_overlap("tokens", "telling"))
    measures = {
        "n_words": F.size("words").cast("long"), "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "n_repeat_words": _repeated_words(F.col("grams")), "toxic": F.col("toxic"),
        # outside of any condition, where Spark turns the table into a constant
        "score": F.aggregate(buckets, F.lit(0.0), lambda s, b: s + F.get(ratios, b)) / F.greatest(F.size(buckets), F.lit(1))}
    # a generated row keeps later filters from being written into the expressions above
    out = out.select("doc", F.inline(F.array(F.struct(*[m.alias(k) for k, m in measures.items()]))))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return out.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~F.col("toxic") & (F.col("score") >= THRESHOLD))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of the documents that people marked as good and not toxic."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document, with the labelled good ones as trusted."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    return quality_verdicts(docs, trusted_documents(labels), labels).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
