"""Typed readers for the patent-study tables.

Each table lives in ``<root>/<name>.parquet``.  Readers project the declared
columns only (so Parquet column pruning applies), keep ids as strings and turn
NaN scores into NULL so that averages and window orders behave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN = T.StructType([
    T.StructField("agent", T.StringType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("confidence_for", T.DoubleType()),
    T.StructField("confidence_against", T.DoubleType()),
    T.StructField("reason", T.StringType()),
    T.StructField("fact_based", T.IntegerType()),
    T.StructField("reason_vec", T.ArrayType(T.FloatType())),
    T.StructField("actions", T.ArrayType(T.StructType([
        T.StructField("target_agent", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("action_reason", T.StringType()),
    ]))),
])

VALIDATION = T.StructType([
    T.StructField("agent", T.StringType()),
    T.StructField("fact_based", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "patent": T.StructType([
        T.StructField("patent_id", T.StringType()),
        T.StructField("patent_type", T.StringType()),
        T.StructField("patent_date", T.DateType()),
        T.StructField("num_claims", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("abstract", T.StringType()),
        T.StructField("fields", T.StringType()),
    ]),
    "citation": T.StructType([
        T.StructField("patent_id", T.StringType()),
        T.StructField("citation_sequence", T.IntegerType()),
        T.StructField("citation_patent_id", T.StringType()),
        T.StructField("citation_date", T.DateType()),
        T.StructField("citation_category", T.StringType()),
    ]),
    "ipc_class": T.StructType([
        T.StructField("patent_id", T.StringType()),
        T.StructField("ipc_sequence", T.IntegerType()),
        T.StructField("section", T.StringType()),
        T.StructField("ipc_class", T.StringType()),
        T.StructField("subclass", T.StringType()),
        T.StructField("main_group", T.StringType()),
        T.StructField("subgroup", T.StringType()),
    ]),
    "patent_assignee": T.StructType([
        T.StructField("patent_id", T.StringType()),
        T.StructField("assignee_sequence", T.IntegerType()),
        T.StructField("assignee_id", T.StringType()),
        T.StructField("organization", T.StringType()),
        T.StructField("assignee_type", T.IntegerType()),
        T.StructField("location_country", T.StringType()),
    ]),
    "patent_inventor": T.StructType([
        T.StructField("patent_id", T.StringType()),
        T.StructField("inventor_sequence", T.IntegerType()),
        T.StructField("inventor_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]),
    "other_reference": T.StructType([
        T.StructField("patent_id", T.StringType()),
        T.StructField("reference_sequence", T.IntegerType()),
        T.StructField("reference_text", T.StringType()),
    ]),
    "debate_trace": T.StructType([
        T.StructField("trace_id", T.LongType()),
        T.StructField("patent_id", T.StringType()),
        T.StructField("prompt_version", T.StringType()),
        T.StructField("patent_title", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("rounds", T.ArrayType(T.ArrayType(TURN))),
        T.StructField("validations", T.ArrayType(T.ArrayType(VALIDATION))),
        T.StructField("termination_round", T.IntegerType()),
        T.StructField("termination_reason", T.StringType()),
        T.StructField("final_prediction", T.IntegerType()),
        T.StructField("final_confidence", T.DoubleType()),
    ]),
    "persona_reply": T.StructType([
        T.StructField("reply_id", T.LongType()),
        T.StructField("trace_id", T.LongType()),
        T.StructField("patent_id", T.StringType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("agent", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("raw_text", T.StringType()),
    ]),
    "prediction_log": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("label_pct", T.IntegerType()),
        T.StructField("config", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("seed", T.IntegerType()),
        T.StructField("field", T.StringType()),
        T.StructField("patent_id", T.StringType()),
        T.StructField("y", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
    ]),
    "selection_signal": T.StructType([
        T.StructField("variable", T.StringType()),
        T.StructField("signal", T.StringType()),
        T.StructField("seed", T.IntegerType()),
        T.StructField("label_pct", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]),
    "field_code": T.StructType([
        T.StructField("field", T.StringType()),
        T.StructField("field_name", T.StringType()),
        T.StructField("sector", T.StringType()),
    ]),
}

# Debates about further patents, recorded alike.
SCHEMAS["debate_archive"] = SCHEMAS["debate_trace"]

# The six bulk patent tables, in load order.
BULK_TABLES = ["patent", "citation", "ipc_class", "patent_assignee",
               "patent_inventor", "other_reference"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema (columns in declared order)."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(root, name))
    return df.select(*[F.col(f.name) for f in schema.fields])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark's file systems know the path."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def read_optional(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet path if it exists, else an empty frame of ``schema``."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def predictions(spark: SparkSession, root: str) -> DataFrame:
    """Scored test rows with NaN scores turned into NULL."""
    df = read_table(spark, root, "prediction_log")
    return df.withColumn("score", F.when(F.isnan("score"), None).otherwise(F.col("score")))


def signals(spark: SparkSession, root: str) -> DataFrame:
    """Variable-selection evidence with NaN values turned into NULL."""
    df = read_table(spark, root, "selection_signal")
    return df.withColumn("value", F.when(F.isnan("value"), None).otherwise(F.col("value")))


#: Text in double quotes, inner ones doubled; backslashes and blanks are ordinary signs.
DELIMITED = {"header": True, "quote": '"', "escape": '"', "dateFormat": "yyyy-MM-dd", "ignoreLeadingWhiteSpace": False,
             "ignoreTrailingWhiteSpace": False}


def read_delimited(spark: SparkSession, path: str, columns: T.StructType, sep: str = ",") -> DataFrame:
    """Read delimited text with a header line; ``rejected`` holds lines that do not fit the columns.

    Text stands in double quotes, inner ones doubled; it may hold separators,
    line breaks and backslashes.  An unquoted empty field is null, a quoted one
    an empty text.  A byte order mark is ignored.  ``path`` is a file or a folder
    of files.  Since text may hold line breaks, one task reads a file, so large
    tables belong in many.
    """
    schema = T.StructType([*columns.fields, T.StructField("rejected", T.StringType())])
    return (spark.read.schema(schema).option("columnNameOfCorruptRecord", "rejected")
            .options(**DELIMITED, sep=sep, multiLine=True, lineSep="\n",
                     # a text that no table holds: empty texts must not count as null
                     nullValue="\ufdd0", emptyValue="").csv(path))


def write_delimited(df: DataFrame, path: str, by: str | None = None, sep: str = ",") -> None:
    """Write delimited text as ``read_delimited`` reads it, each file with a byte order mark and a header line.

    Null is an empty field, empty text two quotes.  ``by`` names a column whose
    values get a folder each; it is not among the fields.
    """
    first, *others = [c for c in df.columns if c != by]
    # the mark is written as the first sign of the header
    marked = df.select(F.col(first).alias("\ufeff" + first), *others, *([by] if by else []))
    writer = marked.write.options(**DELIMITED, sep=sep, nullValue="", emptyValue='""', encoding="UTF-8")
    (writer.partitionBy(by) if by else writer).csv(path)
