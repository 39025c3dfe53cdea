"""A content-addressed web archive: WARC records whose equal payloads are stored once.

An archive is two tables.  ``records`` keeps the exact header of every record and
the SHA-256 digest of its payload; ``payloads`` keeps the bytes behind each
digest.  Of records with equal payloads the one with the smallest id is a
``response`` and the others are ``revisit`` records that refer to it.  Joining
the two tables gives back every record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.session import new_work_dir
from ledgerlint.sources.tables import read_table

PLAIN_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
LINE = "\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 digest in base 32, as WARC headers carry it."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), PLAIN_DIGITS, BASE32_DIGITS)


def header_line(name: str, value: Column) -> Column:
    """One header line, or nothing where the value is NULL; line breaks in values are escaped."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(LINE)), F.lit(""))


def record_urn(ident: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), ident.cast("string"), F.lit(">"))


def write_archive(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_bytes: int = 0,
    archived_at: dt.datetime | None = None,
) -> None:
    """Writes one record per row of ``pages`` to ``folder``, dated ``archived_at`` (UTC; default: now).

    Payloads below ``least_bytes`` are never revisits.  A NULL payload is empty.
    Rows repeated whole give equal records, all of the same type; rows without
    an id never stand for others unless no row with their payload has one.
    Further columns are not archived.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = rows.groupBy("digest").agg(F.min("id").alias("first_id"))

    facts = rows.select("id", "url", "digest", F.octet_length("payload").alias("length"), sha1_base32(F.col("payload")).alias("sha1"))
    facts = facts.join(first, "digest")
    revisit = (F.col("length") >= least_bytes) & ~F.col("id").eqNullSafe(F.col("first_id"))
    kind = F.when(revisit, "revisit").otherwise("response")
    date = f"{archived_at or dt.datetime.now(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"
    header = F.concat(
        F.lit(f"WARC/1.1{LINE}"),
        header_line("WARC-Type", kind),
        header_line("WARC-Record-ID", record_urn(F.col("id"))),
        header_line("WARC-Date", F.lit(date)),
        header_line("WARC-Target-URI", F.col("url")),
        header_line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        header_line("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        header_line("WARC-Refers-To", F.when(revisit, record_urn(F.col("first_id")))),
        header_line("Content-Type", F.lit("text/html; charset=utf-8")),
        header_line("Content-Length", F.when(revisit, 0).otherwise(F.col("length"))),
    )
    facts.select(header.alias("header"), "digest").write.parquet(f"{folder}/records")

    # Payloads of one digest are equal, so any of them serves; copies are dropped before the shuffle.
    stored = rows.select("digest", "payload").dropDuplicates(["digest"])
    stored.write.parquet(f"{folder}/payloads")


def field(name: str, pattern: str = "([^\\r]*)") -> Column:
    """A header's value; NULL where the header is missing."""
    found = F.regexp_extract("header", f"\\r\\n{name}: {pattern}\\r\\n", 1)
    return F.when(F.contains("header", F.lit(f"{LINE}{name}: ")), found)


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """(digest, payload); bytes that no longer match their digest raise an error."""
    stored = spark.read.schema("digest string, payload binary").parquet(f"{folder}/payloads")
    intact = F.sha2("payload", 256) == F.col("digest")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")
    return stored.select("digest", F.when(intact, F.col("payload")).otherwise(damaged).alias("payload"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """(header, digest) of every record."""
    return spark.read.schema("header string, digest string").parquet(f"{folder}/records")


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each record as its exact header and full payload; revisits get the payload that they refer to."""
    return read_records(spark, folder).join(read_payloads(spark, folder), "digest").select("header", "payload")


def warc_bytes(header: Column, payload: Column) -> Column:
    """A record as it stands in a WARC file; a revisit has no block of its own."""
    revisit = F.contains(header, F.lit(f"{LINE}WARC-Type: revisit{LINE}"))
    block = F.when(revisit, F.lit(b"")).otherwise(payload)
    return F.concat(header.cast("binary"), F.lit(LINE.encode()), block, F.lit((LINE * 2).encode()))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages and reads back each one's type, payload size and digest from the archive."""
    folder = new_work_dir(spark, "archive")
    write_archive(read_table(spark, tables_dir, "pages"), folder)
    payloads = read_payloads(spark, folder).select(
        "digest",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
    )
    page = "<urn:page:([^>]*)>"
    return (
        read_records(spark, folder)
        .join(payloads, "digest")
        .select(
            field("WARC-Record-ID", page).cast("long").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            field("WARC-Type").alias("record_type"),
            field("WARC-Refers-To", page).cast("long").alias("refers_to"),
        )
    )
