"""What the daily rebuilt landing snapshot gains, changes and loses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint import config
from ledgerlint.functions.rules import transaction_rules
from ledgerlint.operators import dedup
from ledgerlint.plans.file_flow import latest_lines
from ledgerlint.plans.landing import LANDING_TYPED_READ_SQL
from ledgerlint.plans.sql_rules import OK_SQL
from ledgerlint.schema import LANDING_COLUMNS
from ledgerlint.sources import landing
from ledgerlint.sources.tables import LANDING, read_table

VALUES = tuple(c for c in LANDING_COLUMNS if c != "trans_id")


def landing_day(file_name: str = "file_name") -> F.Column:
    """The day of a dated landing file, as yyyyMMdd: characters 9 to 16 of its name."""
    return F.substring(F.col(file_name), 9, 8)


def snapshot_changes(parsed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per landing day, how the clean snapshot of all lines up to it differs from the day before.

    Each id's lines shrink to the latest one of every day before anything is compared, so an id
    in very many lines costs one row a day.
    """
    version = F.struct("trans_timestamp", "file_name", "line_no", *[c for c in VALUES if c != "trans_timestamp"])
    days = parsed.where("trans_id IS NOT NULL").groupBy("trans_id", landing_day().alias("landing_day"))
    by_day = Window.partitionBy("trans_id").orderBy("landing_day")
    latest = days.agg(F.max(version).alias("latest")).withColumn("latest", F.max("latest").over(by_day))
    rows = latest.select("landing_day", "trans_id", *[F.col(f"latest.{c}").alias(c) for c in VALUES])
    entry = F.when(transaction_rules(as_of).valid(), F.struct(*VALUES))
    rows = rows.select("landing_day", "trans_id", entry.alias("entry"))
    rows = rows.withColumn("before", F.lag("entry").over(by_day)).where("NOT (entry <=> before)")
    change = F.when(F.col("entry").isNull(), "removed").when(F.col("before").isNull(), "added").otherwise("updated")
    return rows.select("landing_day", "trans_id", change.alias("change"), *[F.col(f"entry.{c}").alias(c) for c in VALUES])


def snapshot_at(changes: DataFrame, day: str | None = None) -> DataFrame:
    """The clean snapshot after a landing day (default: the last one), from the changes up to it."""
    seen = changes if day is None else changes.where(F.col("landing_day") <= day)
    last = dedup.latest_per_key(seen, ["trans_id"], [F.col("landing_day").desc()])
    return last.where("change <> 'removed'").select(*LANDING_COLUMNS)


def landing_snapshot_changes(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """Ids that each landing day added to, updated in or removed from the clean snapshot."""
    return snapshot_changes(landing.parse_lines(read_table(spark, tables_dir, LANDING)), as_of)


LANDING_SNAPSHOT_CHANGES_SQL = f"""
WITH parsed AS (SELECT *, substr(file_name, 9, 8) AS landing_day FROM ({LANDING_TYPED_READ_SQL})),
days AS (SELECT DISTINCT landing_day FROM parsed),
snapshots AS (
  SELECT d.landing_day, p.* EXCLUDE (landing_day)
  FROM days d JOIN parsed p ON p.landing_day <= d.landing_day
  QUALIFY row_number() OVER (PARTITION BY d.landing_day, trans_id
                             ORDER BY trans_timestamp DESC NULLS LAST, file_name DESC, line_no DESC) = 1
),
entries AS (SELECT * FROM snapshots WHERE {OK_SQL} IS TRUE),
steps AS (SELECT landing_day, lag(landing_day) OVER (ORDER BY landing_day) AS day_before FROM days),
new AS (SELECT s.*, e.* EXCLUDE (landing_day) FROM steps s JOIN entries e ON e.landing_day = s.landing_day),
old AS (SELECT s.*, e.* EXCLUDE (landing_day) FROM steps s JOIN entries e ON e.landing_day = s.day_before)
SELECT coalesce(n.landing_day, o.landing_day) AS landing_day, coalesce(n.trans_id, o.trans_id) AS trans_id,
       CASE WHEN o.trans_id IS NULL THEN 'added' WHEN n.trans_id IS NULL THEN 'removed' ELSE 'updated' END AS change,
       n.trans_timestamp, n.acct_number, n.customer_id, n.trans_type, n.amount
FROM new n FULL JOIN old o ON n.landing_day = o.landing_day AND n.trans_id = o.trans_id
WHERE (n.trans_id, n.trans_timestamp, n.acct_number, n.customer_id, n.trans_type, n.amount)
      IS DISTINCT FROM (o.trans_id, o.trans_timestamp, o.acct_number, o.customer_id, o.trans_type, o.amount)
"""


def lost_payments(parsed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Valid payments that the clean snapshot lacks because a different payment reused their id.

    Lines of one id are the same payment if account and customer are equal.  The snapshot keeps
    the latest line of an id, whatever its validity; each other payment's latest valid line is lost.
    """
    named = parsed.where("trans_id IS NOT NULL")
    order = [F.col("trans_timestamp").desc_nulls_last(), F.col("file_name").desc(), F.col("line_no").desc()]
    valid = dedup.latest_valid(named, transaction_rules(as_of), ["trans_id", "acct_number", "customer_id"], order)
    kept = latest_lines(named).select(
        "trans_id",
        F.struct("acct_number", "customer_id").alias("_payment"),
        F.col("file_name").alias("kept_file"),
        F.col("line_no").alias("kept_line"),
    )
    lost = valid.join(kept, "trans_id").where(~F.struct("acct_number", "customer_id").eqNullSafe(F.col("_payment")))
    columns = ["trans_id", "acct_number", "customer_id", "trans_timestamp", "trans_type", "amount"]
    return lost.select(*columns, "file_name", "line_no", "kept_file", "kept_line")


def landing_id_collisions(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """Payments of the landing files lost to a reused transaction id, with the line kept instead."""
    return lost_payments(landing.parse_lines(read_table(spark, tables_dir, LANDING)), as_of)


LANDING_ID_COLLISIONS_SQL = f"""
WITH parsed AS (SELECT * FROM ({LANDING_TYPED_READ_SQL}) WHERE trans_id IS NOT NULL),
kept AS (
  SELECT * FROM parsed
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY trans_timestamp DESC NULLS LAST, file_name DESC, line_no DESC) = 1
),
valid AS (
  SELECT * FROM parsed WHERE {OK_SQL} IS TRUE
  QUALIFY row_number() OVER (PARTITION BY trans_id, acct_number, customer_id
                             ORDER BY trans_timestamp DESC NULLS LAST, file_name DESC, line_no DESC) = 1
)
SELECT v.trans_id, v.acct_number, v.customer_id, v.trans_timestamp, v.trans_type, v.amount, v.file_name, v.line_no,
       k.file_name AS kept_file, k.line_no AS kept_line
FROM valid v JOIN kept k ON v.trans_id = k.trans_id
WHERE (v.acct_number, v.customer_id) IS DISTINCT FROM (k.acct_number, k.customer_id)
"""
