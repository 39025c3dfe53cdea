"""Landing files: typed parsing of landing lines, and dated CSV files.

A landing line is the text of one data line of a landing CSV file, with the
file's name and the line number (line 1 is the header).  Parsing keeps every
line: fields that do not parse become NULL and the line is flagged malformed,
so bad input stays visible instead of failing the read or forcing string types.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint.functions import parsing
from ledgerlint.operators import inference
from ledgerlint.schema import LANDING_COLUMNS, LANDING_TYPED_SCHEMA
from ledgerlint.sources.sinks import MAX_RECORDS_PER_FILE

TEXT_FIELDS = ("trans_id", "acct_number", "customer_id", "trans_type")

# Timestamps are written with all six fraction digits so a read-back keeps microseconds.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Text is kept exactly: nothing is trimmed, and a quote within a field is doubled.
CSV_TEXT_OPTIONS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}

# On reading, fields may hold line breaks, and only a field without quotes is NULL: "" is empty text.
CSV_READ_OPTIONS = {**CSV_TEXT_OPTIONS, "multiLine": True, "nullValue": "\x01"}

# Every field of a landing CSV line, as text.
TEXT_FIELDS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LANDING_COLUMNS])


def parse_lines(lines: DataFrame, keep_text: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Typed landing lines plus ``malformed``.

    Text fields are kept as written (an empty field is NULL, nothing trimmed);
    timestamps and amounts must match their strict layouts.  With
    ``keep_text`` the raw timestamp and amount texts stay as
    ``trans_timestamp_text`` and ``amount_text``; columns in ``keep`` stay too.
    """
    ts_text = F.col("trans_timestamp")
    amount_text = F.col("amount")
    ts = parsing.parse_timestamp(ts_text)
    amount = parsing.parse_amount(amount_text)
    malformed = parsing.unparsable(ts_text, ts) | parsing.unparsable(amount_text, amount)
    cols = [
        "file_name",
        "line_no",
        parsing.blank_to_null("trans_id").alias("trans_id"),
        ts.alias("trans_timestamp"),
        parsing.blank_to_null("acct_number").alias("acct_number"),
        parsing.blank_to_null("customer_id").alias("customer_id"),
        parsing.blank_to_null("trans_type").alias("trans_type"),
        amount.alias("amount"),
        malformed.alias("malformed"),
    ]
    if keep_text:
        cols += [ts_text.alias("trans_timestamp_text"), amount_text.alias("amount_text")]
    return lines.select(*cols, *keep)


def parse_errors(lines: DataFrame) -> DataFrame:
    """Lines with a non-empty timestamp or amount that does not parse, naming the bad fields."""
    ts_text, amount_text = F.col("trans_timestamp"), F.col("amount")
    bad_ts = parsing.unparsable(ts_text, parsing.parse_timestamp(ts_text))
    bad_amount = parsing.unparsable(amount_text, parsing.parse_amount(amount_text))
    bad = F.filter(
        F.array(F.when(bad_ts, F.lit("trans_timestamp")), F.when(bad_amount, F.lit("amount"))),
        lambda x: x.isNotNull(),
    )
    return lines.filter(bad_ts | bad_amount).select(
        "file_name", "line_no", bad.alias("bad_fields"), "trans_timestamp", "amount"
    )


def read_csv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Landing CSV files with a header, typed by the same strict layouts as stored landing lines.

    With ``infer``, each column instead gets the narrowest type that holds every value of
    all files (see :mod:`ledgerlint.operators.inference`), which takes one more pass.

    A field that does not fit its type becomes NULL, and the line's fields are
    kept in ``_corrupt_record``.
    """
    reader = spark.read.option("header", True).option("recursiveFileLookup", True).options(**CSV_READ_OPTIONS)
    rows = reader.schema(TEXT_FIELDS_SCHEMA).csv(path)
    if infer:
        return inference.with_types(rows, inference.column_types(inference.infer_types(rows, LANDING_COLUMNS, ["trans_id"])))
    rows = rows.select(F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("long").alias("line_no"), "*")
    rows = rows.withColumn("_line", F.to_csv(F.struct(*LANDING_COLUMNS)))
    typed = parse_lines(rows, keep=["_line"])
    return typed.select(*LANDING_COLUMNS, F.when(F.col("malformed"), F.col("_line")).alias("_corrupt_record"))


def write_dated_csv(df: DataFrame, root: str, date_col: str = "load_date") -> None:
    """Writes the six landing columns as CSV with a header, one folder per date.

    Writing a date again replaces that date's files and leaves other dates
    alone (dynamic partition overwrite).  Timestamps keep microseconds.
    Rebalancing gathers each date in few files and splits a large one over
    several tasks.
    """
    out = df.select(
        F.coalesce(F.date_format(date_col, "yyyyMMdd"), F.lit("undated")).alias("day"), *LANDING_COLUMNS
    )
    (
        out.hint("rebalance", "day")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .options(**CSV_TEXT_OPTIONS)
        .partitionBy("day")
        .csv(root)
    )


def read_dated_csv(spark: SparkSession, root: str) -> DataFrame:
    """Dated landing CSV files read back as typed rows with their load date."""
    schema = T.StructType([*LANDING_TYPED_SCHEMA.fields, T.StructField("day", T.StringType())])
    df = (
        spark.read.option("header", True)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .options(**CSV_READ_OPTIONS)
        .schema(schema)
        .csv(root)
    )
    load_date = F.when(F.col("day") != "undated", F.to_date("day", "yyyyMMdd"))
    return df.select(load_date.alias("load_date"), *LANDING_COLUMNS)


def file_name_of(path_col: str, components: int) -> F.Column:
    """The last ``components`` parts of a file's URL, such as ``landing/YYYYMMDD/txn_000001.csv``, as plain text."""
    parts = F.split(F.url_decode(F.replace(F.col(path_col), F.lit("+"), F.lit("%2B"))), "/")
    return F.array_join(F.slice(parts, -components, components), "/")


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], name_components: int = 3, numbered: bool = True
) -> DataFrame:
    """Landing CSV files as landing lines: file name, line number and the six fields as text.

    Fields may hold delimiters, quotes and line breaks, and come back unchanged.
    ``line_no`` counts records within a file: the header is 1, the first data line 2.
    A file is read as a stream by one task, so its size is not bound by memory.  The
    result feeds the file flow the same way a stored table of landing lines does.
    Numbering takes a second pass over the files; without it ``line_no`` is NULL.
    """
    reader = spark.read.schema(TEXT_FIELDS_SCHEMA).option("header", True).options(**CSV_READ_OPTIONS)
    name = file_name_of("_metadata.file_path", name_components).alias("file_name")
    if not numbered:
        return reader.csv(paths).select(name, F.lit(None).cast("long").alias("line_no"), *LANDING_COLUMNS)
    # Ids rise along each file, since no file is split; counting from a file's first id gives line numbers.
    rows = reader.csv(paths).select(name, F.monotonically_increasing_id().alias("_place"), *LANDING_COLUMNS)
    first = rows.groupBy("file_name").agg(F.min("_place").alias("_first"))
    line_no = (F.col("_place") - F.col("_first") + 2).alias("line_no")
    return rows.join(first, "file_name").select("file_name", line_no, *LANDING_COLUMNS)
