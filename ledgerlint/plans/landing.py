"""Landing lines: typed reads, parse errors and dated CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.operators import inference
from ledgerlint.schema import LANDING_COLUMNS
from ledgerlint.session import new_work_dir
from ledgerlint.sources import landing
from ledgerlint.sources.tables import LANDING, RAW, read_table

# DuckDB spellings of the strict landing layouts (full-string matches).
TIMESTAMP_MATCH_SQL = "regexp_full_match(trans_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')"
AMOUNT_MATCH_SQL = "regexp_full_match(amount, '-?[0-9]+([.][0-9]{1,2})?')"
PARSED_TS_SQL = f"CASE WHEN {TIMESTAMP_MATCH_SQL} THEN TRY_CAST(trans_timestamp AS TIMESTAMP) END"
PARSED_AMOUNT_SQL = f"CASE WHEN {AMOUNT_MATCH_SQL} THEN TRY_CAST(amount AS DECIMAL(18,2)) END"
BAD_TS_SQL = f"(trans_timestamp IS NOT NULL AND trans_timestamp <> '' AND ({PARSED_TS_SQL}) IS NULL)"
BAD_AMOUNT_SQL = f"(amount IS NOT NULL AND amount <> '' AND ({PARSED_AMOUNT_SQL}) IS NULL)"


def landing_typed_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing line under the explicit schema, unparsable fields NULL and flagged malformed.

    The raw text of the malformed lines' fields is kept as a side table
    (``malformed_lines`` under a fresh work folder), since the typed columns
    hold NULL where the text did not parse.
    """
    lines = read_table(spark, tables_dir, LANDING)
    keep_malformed_text(lines, f"{new_work_dir(spark, 'typed-read')}/malformed_lines")
    return landing.parse_lines(lines)


def keep_malformed_text(lines: DataFrame, path: str) -> None:
    """Writes the malformed lines with their raw timestamp and amount text."""
    typed = landing.parse_lines(lines, keep_text=True)
    typed.filter("malformed").write.mode("overwrite").parquet(path)


LANDING_TYPED_READ_SQL = f"""
SELECT file_name, line_no, NULLIF(trans_id, '') AS trans_id, {PARSED_TS_SQL} AS trans_timestamp,
       NULLIF(acct_number, '') AS acct_number, NULLIF(customer_id, '') AS customer_id,
       NULLIF(trans_type, '') AS trans_type, {PARSED_AMOUNT_SQL} AS amount,
       ({BAD_TS_SQL} OR {BAD_AMOUNT_SQL}) AS malformed
FROM landing_rows
"""


def landing_parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines whose non-empty timestamp or amount does not parse, with the raw texts."""
    return landing.parse_errors(read_table(spark, tables_dir, LANDING))


LANDING_PARSE_ERRORS_SQL = f"""
SELECT file_name, line_no,
       list_filter([CASE WHEN {BAD_TS_SQL} THEN 'trans_timestamp' END,
                    CASE WHEN {BAD_AMOUNT_SQL} THEN 'amount' END], lambda x: x IS NOT NULL) AS bad_fields,
       trans_timestamp, amount
FROM landing_rows WHERE {BAD_TS_SQL} OR {BAD_AMOUNT_SQL}
"""


def landing_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every raw row's landing columns as dated CSV files and returns them as read back."""
    raw = read_table(spark, tables_dir, RAW)
    root = f"{new_work_dir(spark, 'landing-export')}/landing"
    landing.write_dated_csv(raw, root)
    return landing.read_dated_csv(spark, root)


LANDING_CSV_EXPORT_SQL = """
SELECT load_date, trans_id, trans_timestamp, acct_number, customer_id, trans_type, amount
FROM raw_transactions
"""


def landing_inferred_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which value types each landing field has, where they first occur, and the column type that follows.

    Every line is also loaded into a table with these column types, under a fresh work folder.
    """
    lines = read_table(spark, tables_dir, LANDING)
    place = [F.col("file_name").alias("first_file"), F.col("line_no").alias("first_line")]
    found = f"{new_work_dir(spark, 'inferred-types')}/value_types"
    inference.infer_types(lines, LANDING_COLUMNS, place).coalesce(1).write.parquet(found)
    types = spark.read.parquet(found)
    typed = inference.with_types(lines, inference.column_types(types))
    typed.write.parquet(f"{new_work_dir(spark, 'inferred-types')}/landing_lines")
    return types


_FIELDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS v, file_name, line_no FROM landing_rows" for c in LANDING_COLUMNS
)

LANDING_INFERRED_TYPES_SQL = f"""
WITH fields AS ({_FIELDS_SQL}),
typed AS (
  SELECT *, CASE WHEN coalesce(v, '') = '' THEN 'empty'
                 WHEN regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL THEN 'bigint'
                 WHEN regexp_full_match(v, '-?[0-9]+([.][0-9]+)?|NaN') THEN 'double'
                 WHEN regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?')
                      AND TRY_CAST(v AS TIMESTAMP) IS NOT NULL THEN 'timestamp'
                 ELSE 'string' END AS value_type
  FROM fields
),
kinds AS (SELECT column_name, list_sort(list(DISTINCT value_type)) AS k FROM typed WHERE value_type <> 'empty' GROUP BY 1)
SELECT column_name, value_type, count(*) AS value_count,
       min_by(file_name, (file_name, line_no)) AS first_file, min_by(line_no, (file_name, line_no)) AS first_line,
       any_value(CASE WHEN len(k) = 1 THEN k[1] WHEN k = ['bigint', 'double'] THEN 'double' ELSE 'string' END) AS column_type
FROM typed LEFT JOIN kinds USING (column_name) GROUP BY column_name, value_type
"""
