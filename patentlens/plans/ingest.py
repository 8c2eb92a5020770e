"""Loading, checking and merging the raw inputs.

* ``bulk_patent_ingest`` cleans the six bulk patent tables (typed read, id
  normalisation, de-duplication) and writes them.
* ``load_bulk_text`` loads the same tables from tab-separated text without
  altering a value and keeps the lines that it rejects.
* ``debate_trace_validation`` and ``persona_reply_parse`` check recorded
  debates and raw persona replies against the response format and split
  valid rows from quarantined ones with their reasons.
* ``debate_trace_upsert`` keeps a table with the current attempt per patent
  and prompt version, merging arriving batches by key.  The table is
  partitioned by a hash bucket of the key, so a batch rewrites only the
  buckets it touches (dynamic partition overwrite).

Output folders come from arguments; when none is given a fresh folder below
the session's checkpoint root is used.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patentlens.functions.columns import PERSONAS, clean_cited_id, strip_ws
from patentlens.plans.debate import traces
from patentlens.session import checkpoint_root, work_dir
from patentlens.sources.tables import BULK_TABLES, SCHEMAS, path_exists, read_delimited, read_table, table_path

SORTED_PERSONAS = sorted(PERSONAS)
ACTION_WORDS = ["Support", "Attack"]


# ------------------------------------------------------------------ bulk tables

def normalise_ids(df: DataFrame) -> DataFrame:
    """Patent id columns lose surrounding white space; cited ids also leading zeros."""
    out = df
    if "patent_id" in df.columns:
        out = out.withColumn("patent_id", strip_ws("patent_id"))
    if "citation_patent_id" in df.columns:
        out = out.withColumn("citation_patent_id", clean_cited_id("citation_patent_id"))
    return out


def bulk_patent_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean and write the six bulk patent tables; report rows read, removed and written."""
    target = out_dir or work_dir(spark, "bulk_patent_ingest")
    report = []
    for name in BULK_TABLES:
        raw = read_table(spark, root, name)
        clean = normalise_ids(raw).distinct()
        path = table_path(target, name)
        clean.write.mode("overwrite").parquet(path)
        rows_read = raw.count()
        rows_written = spark.read.parquet(path).count()
        report.append((name, rows_read, rows_read - rows_written, rows_written))
    return spark.createDataFrame(report, "table_name string, rows_read bigint, duplicates_removed bigint, "
                                         "rows_written bigint")


def load_bulk_text(spark: SparkSession, folder: str, out_dir: str | None = None, sep: str = "\t") -> DataFrame:
    """Load ``<folder>/<table>.tsv`` of the six bulk tables as typed Parquet tables; report what was loaded.

    Lines that do not fit the columns go to the table ``rejected`` with the
    name of their table.  Each text file is parsed once.
    """
    target, reports = out_dir or work_dir(spark, "load_bulk_text"), []
    for name in BULK_TABLES:
        columns = SCHEMAS[name].fieldNames()
        staged = f"{target}/parsed/{name}"
        (read_delimited(spark, f"{folder.rstrip('/')}/{name}.tsv", SCHEMAS[name], sep)
         .withColumn("fits", F.col("rejected").isNull()).write.partitionBy("fits").parquet(staged))
        parsed = spark.read.schema(T.StructType([*SCHEMAS[name].fields, T.StructField("rejected", T.StringType()),
                                                 T.StructField("fits", T.BooleanType())])).parquet(staged)
        parsed.where("fits").select(*columns).write.parquet(table_path(target, name))
        (parsed.where("not fits").select(F.lit(name).alias("table_name"), F.col("rejected").alias("line"))
         .write.mode("append").parquet(table_path(target, "rejected")))
        texts = [f.name for f in SCHEMAS[name].fields if isinstance(f.dataType, T.StringType)]
        reports.append(parsed.agg(
            F.lit(name).alias("table_name"), F.count_if("fits").alias("rows_loaded"), F.count_if(~F.col("fits")).alias("rows_rejected"),
            F.coalesce(F.sum(F.when(F.col("fits"), sum(F.col(c).isNull().cast("long") for c in columns))), F.lit(0)).alias("null_cells"),
            F.coalesce(F.sum(F.when(F.col("fits"), sum(F.coalesce(F.length(c), F.lit(0)).cast("long") for c in texts))), F.lit(0)).alias("text_chars")))
    return reduce(DataFrame.unionByName, reports)


# ------------------------------------------------------------------ debate traces

def _not_exactly(values: F.Column, expected: list[str]) -> F.Column:
    """True unless the array holds exactly the expected values once each."""
    lit = F.array(*[F.lit(v) for v in sorted(expected)])
    return ~F.coalesce(F.array_sort(values) == lit, F.lit(False))


def trace_reasons(t: DataFrame) -> DataFrame:
    """Add ``reasons`` (sorted distinct failing rules) and ``valid`` to distinct traces."""
    turns = F.flatten(F.col("rounds"))
    later = F.flatten(F.slice(F.col("rounds"), 2, F.greatest(F.size("rounds") - 1, F.lit(1))))
    checks = {
        "incomplete": F.col("termination_round").isNull(),
        "turns": F.exists("rounds", lambda rd: _not_exactly(F.transform(rd, lambda x: x["agent"]), PERSONAS)),
        "prediction": F.exists(turns, lambda x: ~F.coalesce(x["prediction"].isin(0, 1), F.lit(False))),
        "confidence": F.exists(turns, lambda x: ~F.coalesce(
            x["confidence_for"].between(0.5, 1.0)
            & (F.abs(x["confidence_for"] + x["confidence_against"] - 1) <= 1e-6), F.lit(False))),
        "actions": F.exists(later, lambda x: _not_exactly(
            F.transform(F.coalesce(x["actions"], F.array()), lambda a: a["target_agent"]), PERSONAS)
            | F.exists(F.coalesce(x["actions"], F.array()),
                       lambda a: ~F.coalesce(a["action"].isin(ACTION_WORDS), F.lit(False)))),
        "fact": F.exists(turns, lambda x: x["fact_based"].isNull()),
    }
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    reasons = F.array_sort(F.filter(flags, lambda r: r.isNotNull()))
    return t.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def _write_checked(checked: DataFrame, path: str) -> DataFrame:
    """Write rows once, valid ones to the folder ``valid=true`` and quarantined ones to ``valid=false``."""
    checked.write.mode("overwrite").partitionBy("valid").parquet(path)
    return checked.sparkSession.read.schema(checked.schema).parquet(path)


def debate_trace_validation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Check every attempt against the trace constraints; write valid and quarantined attempts."""
    t = trace_reasons(traces(spark, root).drop("n_rounds"))
    target = out_dir or work_dir(spark, "debate_trace_validation")
    return _write_checked(t, f"{target}/attempts").select("trace_id", "patent_id", "prompt_version", "valid", "reasons")


# ------------------------------------------------------------------ persona replies

REPLY_SCHEMA = T.StructType([
    T.StructField("prediction", T.IntegerType()),
    T.StructField("confidence_for", T.DoubleType()),
    T.StructField("confidence_against", T.DoubleType()),
    T.StructField("reason", T.StringType()),
    T.StructField("actions", T.ArrayType(T.StructType([
        T.StructField("target_agent", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("action_reason", T.StringType()),
    ]))),
])
FENCE = r"(?s)^```(?:[Jj][Ss][Oo][Nn])?\s*(.*?)\s*```$"


def reply_body(raw) -> F.Column:
    """Reply text trimmed, with a surrounding code fence removed."""
    trimmed = strip_ws(raw)
    return F.when(trimmed.rlike(FENCE), F.regexp_extract(trimmed, FENCE, 1)).otherwise(trimmed)


def parse_replies(replies: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed fields, reasons and validity of raw persona replies.

    ``keep`` names further columns of ``replies``, or ``reason`` and ``actions`` of the
    parsed text.
    """
    d = replies.withColumn("_body", reply_body(F.col("raw_text")))
    # inside a list, anything beside the one object is an error or a second entry
    d = d.withColumn("_v", F.when(F.col("_body").startswith("{") & F.col("_body").endswith("}"),
                                  F.try_parse_json(F.concat(F.lit("["), F.col("_body"), F.lit("]")))))
    one = F.col("_v").isNotNull() & F.try_variant_get("_v", "$[1]", "variant").isNull()
    d = d.withColumn("_json_ok", F.coalesce(one, F.lit(False))).withColumn(
        "_j", F.when(F.col("_json_ok"), F.from_json("_body", REPLY_SCHEMA, {"allowSingleQuotes": "false"})))

    def typed(field: str, kind: str, types: str) -> F.Column:
        """The field as ``kind`` where its JSON type is one of ``types``."""
        value = F.try_variant_get("_v", f"$[0].{field}", "variant")
        return F.when(F.col("_json_ok") & F.schema_of_variant(value).rlike(types), F.try_variant_get("_v", f"$[0].{field}", kind))
    number = "^(BIGINT|DECIMAL|DOUBLE)"
    pred, reason = typed("prediction", "int", "^BIGINT"), typed("reason", "string", "^STRING")
    cf, ca = typed("confidence_for", "double", number), typed("confidence_against", "double", number)
    acts = F.col("_j.actions")
    bad_actions = (acts.isNull() | _not_exactly(F.transform(acts, lambda a: a["target_agent"]), PERSONAS)
                   | F.exists(acts, lambda a: ~F.coalesce(a["action"].isin(ACTION_WORDS), F.lit(False))))
    checks = {
        "prediction": ~F.coalesce(pred.isin(0, 1), F.lit(False)),
        "confidence": ~F.coalesce(cf.between(0.5, 1.0) & (F.abs(cf + ca - 1) <= 1e-6), F.lit(False)),
        "reason": reason.isNull(),
        "actions": (F.col("round") >= 1) & F.coalesce(bad_actions, F.lit(True)),
    }
    flags = F.when(~F.col("_json_ok"), F.array(F.lit("json"))).otherwise(
        F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks.items()]), lambda r: r.isNotNull()))
    reasons = F.array_sort(F.array_distinct(flags))
    parsed = {"reason": reason.alias("reason"), "actions": acts.alias("actions")}
    return d.select("reply_id", "trace_id", "round", "agent", *[parsed.get(c, F.col(c)) for c in keep if c in parsed or c in replies.columns], pred.alias("prediction"),
                    cf.alias("confidence_for"), ca.alias("confidence_against"),
                    (F.size(reasons) == 0).alias("valid"), reasons.alias("reasons"), "raw_text")


def persona_reply_parse(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw persona replies, check the response format and quarantine failures."""
    replies = read_table(spark, root, "persona_reply").dropDuplicates(["reply_id"])
    parsed = parse_replies(replies)
    target = out_dir or work_dir(spark, "persona_reply_parse")
    written = _write_checked(parsed.withColumn("raw_text", F.when(~F.col("valid"), F.col("raw_text"))), f"{target}/replies")
    cols = ["reply_id", "trace_id", "round", "agent", "prediction", "confidence_for", "confidence_against",
            "valid", "reasons"]
    return written.select(*cols)


def rebuilt_turns(spark: SparkSession, root: str) -> DataFrame:
    """The first valid reply of each persona in each round of a debate."""
    replies = read_table(spark, root, "persona_reply").dropDuplicates(["reply_id"])
    valid = parse_replies(replies, ["received_at", "reason", "actions"]).where("valid")
    turns = valid.withColumn("persona", F.lower(strip_ws("agent")))
    first = Window.partitionBy("trace_id", "round", "persona").orderBy("received_at", "reply_id")
    return turns.withColumn("_r", F.row_number().over(first)).where("_r = 1").select(
        "trace_id", "round", "persona", "reply_id", "prediction", "confidence_for", "confidence_against", "reason", "actions")


def recorded_turns(attempts: DataFrame) -> DataFrame:
    """The first turn of each named persona in each recorded round: trace_id, round, persona, prediction, confidence_for."""
    rounds = attempts.select("trace_id", F.posexplode("rounds").alias("round", "turns"))
    turns = rounds.select("trace_id", "round", F.posexplode("turns").alias("place", "turn")).where("turn.agent is not null")
    return turns.groupBy("trace_id", "round", F.lower(strip_ws("turn.agent")).alias("persona")).agg(
        F.min_by(F.struct("turn.prediction", "turn.confidence_for"), "place").alias("t")).select("trace_id", "round", "persona", "t.*")


def debate_trace_rebuild(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Debates put together from the personas' raw replies, compared turn by turn with the recorded attempts.

    The rebuilt debates are written to ``<out_dir>/debates``: trace_id and rounds,
    each with its number and turns.
    """
    target = out_dir or work_dir(spark, "debate_trace_rebuild")
    rebuilt_turns(spark, root).write.parquet(f"{target}/turns")
    turns = spark.read.parquet(f"{target}/turns")
    # a debate holds a few rounds of a few turns
    rounds = turns.groupBy("trace_id", "round").agg(F.array_sort(F.collect_list(F.struct(
        "persona", "reply_id", "prediction", "confidence_for", "confidence_against", "reason", "actions"))).alias("turns"))
    (rounds.groupBy("trace_id").agg(F.array_sort(F.collect_list(F.struct("round", "turns"))).alias("rounds"))
     .write.parquet(f"{target}/debates"))

    asked = read_table(spark, root, "persona_reply").select("trace_id").distinct()
    attempts = traces(spark, root).join(asked, "trace_id", "left_semi")
    pairs = (turns.select("trace_id", "round", "persona", F.struct("prediction", "confidence_for").alias("new"))
             .join(recorded_turns(attempts).select("trace_id", "round", "persona", F.struct("prediction", "confidence_for").alias("old")),
                   ["trace_id", "round", "persona"], "full"))
    new, old = F.col("new").isNotNull(), F.col("old").isNotNull()
    agree = (F.col("new.prediction") == F.col("old.prediction")) & (F.abs(F.col("new.confidence_for") - F.col("old.confidence_for")) <= 1e-6)
    counts = pairs.groupBy("trace_id").agg(
        F.count_if(new).alias("n_turns"), F.count_if(old & ~new).alias("n_missing"), F.count_if(new & ~old).alias("n_extra"),
        F.count_if(new & old & ~F.coalesce(agree, F.lit(False))).alias("n_conflicts"))
    known = attempts.select("trace_id", F.lit(True).alias("recorded"))
    return (asked.join(known, "trace_id", "left").join(counts, "trace_id", "left")
            .fillna({"recorded": False, "n_turns": 0, "n_missing": 0, "n_extra": 0, "n_conflicts": 0})
            .select("trace_id", "recorded", "n_turns", "n_missing", "n_extra", "n_conflicts"))


# ------------------------------------------------------------------ upsert by key

UPSERT_KEY = ["patent_id", "prompt_version"]


def _bucket(n_buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*UPSERT_KEY), F.lit(n_buckets)).cast("int")


def current_attempts(attempts: DataFrame) -> DataFrame:
    """Per key: the latest complete attempt (else the latest one) and the attempt count."""
    w = Window.partitionBy(*UPSERT_KEY).orderBy(F.col("complete").desc(), F.col("started_at").desc(),
                                                F.col("trace_id").desc())
    n = F.count(F.lit(1)).over(Window.partitionBy(*UPSERT_KEY))
    return (attempts.withColumn("n_attempts", n).withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") == 1).drop("_r"))


def merge_attempts(spark: SparkSession, batch: DataFrame, table_dir: str, n_buckets: int = 16) -> None:
    """Merge a batch of debate attempts into the attempt and current tables by key.

    Idempotent: attempts are keyed by trace id, so a replayed batch changes
    nothing; the final state does not depend on batch order or split.
    """
    new = (batch.select("trace_id", "patent_id", "prompt_version", "started_at",
                        F.col("termination_round").isNotNull().alias("complete"))
           .dropDuplicates(["trace_id"]).withColumn("bucket", _bucket(n_buckets)))
    touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
    if not touched:
        return
    attempts_path, current_path = f"{table_dir}/attempts", f"{table_dir}/current"
    merged = new
    if path_exists(spark, attempts_path):
        old = spark.read.parquet(attempts_path).where(F.col("bucket").isin(touched))
        merged = old.unionByName(new)
    checkpoint_root(spark)
    merged = merged.dropDuplicates(["trace_id"]).checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(attempts_path))
    (current_attempts(merged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(current_path))


def debate_trace_upsert(spark: SparkSession, root: str, n_batches: int = 4, out_dir: str | None = None,
                        n_buckets: int = 16) -> DataFrame:
    """Merge debate attempts, arriving in batches by recorded_at, into the current-attempt table."""
    t = read_table(spark, root, "debate_trace").select(
        "trace_id", "patent_id", "prompt_version", "started_at", "recorded_at", "termination_round")
    probs = [i / n_batches for i in range(1, n_batches)]
    cuts = t.agg(F.percentile_approx(F.col("recorded_at").cast("double"), probs, 10000)).first()[0] or []
    arrival = F.col("recorded_at").cast("double")
    edges = [None, *cuts, None]
    table_dir = out_dir or work_dir(spark, "debate_trace_upsert")
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (arrival > lo)
        if hi is not None:
            cond = cond & (arrival <= hi)
        merge_attempts(spark, t.where(cond), table_dir, n_buckets)
    return spark.read.parquet(f"{table_dir}/current").select(
        "patent_id", "prompt_version", "trace_id", "started_at", "complete", "n_attempts")
