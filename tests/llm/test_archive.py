"""Archived pages come back byte for byte, with equal payloads stored once."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlint.llm import archive
from ledgerlint.session import new_work_dir


def test_archive_round_trip(spark):
    pages = [(5, "http://a/\r\nx", "<p>é</p>", 1), (2, "http://b", "<p>é</p>", 2), (3, None, None, 3), (4, "u", "", 4)]
    folder = new_work_dir(spark, "archive-test")
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string, digest int"), folder)
    assert archive.read_payloads(spark, folder).count() == 2
    records = [(r.header, bytes(r.payload).decode()) for r in archive.restore_records(spark, folder).collect()]
    by_id = {h.split("<urn:page:")[1].split(">")[0]: (h, p) for h, p in records}
    assert {k: p for k, (_, p) in by_id.items()} == {"5": "<p>é</p>", "2": "<p>é</p>", "3": "", "4": ""}
    assert "WARC-Type: revisit" in by_id["5"][0] and "WARC-Refers-To: <urn:page:2>" in by_id["5"][0]
    assert "WARC-Type: response" in by_id["3"][0] and "http://a/%0D%0Ax" in by_id["5"][0]


def test_records_as_they_stand_in_a_file(spark):
    url = "http://a/WARC-Type: revisit"
    folder, when = new_work_dir(spark, "archive-bytes"), dt.datetime(2024, 2, 3, 4, 5, 6)
    pages = spark.createDataFrame([(1, url, "<p>é"), (2, url, "<p>é")], "page_id long, url string, html string")
    archive.write_archive(pages, folder, archived_at=when)
    rows = archive.restore_records(spark, folder).select(archive.warc_bytes(F.col("header"), F.col("payload")).alias("raw"))
    records = sorted(bytes(r.raw).decode() for r in rows.collect())
    shared = "WARC-Date: 2024-02-03T04:05:06Z\r\nWARC-Target-URI: http://a/WARC-Type: revisit\r\n"
    for number, record in enumerate(records, 1):
        head, block = record.split("\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in head.split("\r\n")[1:])
        assert head.startswith("WARC/1.1\r\n") and shared in head + "\r\n"
        assert fields["WARC-Record-ID"] == f"<urn:page:{number}>"
        assert block == ("<p>é" if number == 1 else "") + "\r\n\r\n"
        assert int(fields["Content-Length"]) == len(block.encode()) - 4
        assert ("WARC-Profile" in fields) == (number == 2)
