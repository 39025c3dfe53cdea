"""Streaming jobs: results equal a sequential model, across restarts and replays."""

import csv
import datetime as dt
import os
import tempfile

import pytest
from ledgerlint.schema import HELD_COLUMNS, RAW_SCHEMA
from ledgerlint.sources import landing
from ledgerlint.sources.files import move_file, move_files
from ledgerlint.streaming import common, landing_files, raw_batches
from tests.edge_rows import raw_row

AS_OF = dt.datetime(2024, 1, 31)

# Raw rows made up for the test, three batches; ids repeat across batches, one batch has a retried copy.
BATCHES = {
    "B20240101-01": [
        (1, "A", "2024-01-01 10:00:00", "DEBIT", "10.00"),
        (2, "A", "2024-01-01 11:00:00", "DEBIT", "-1.00"),
        (3, "B", "2024-01-01 10:00:00", "CREDIT", "5.00"),
        (4, None, "2024-01-01 10:00:00", "CREDIT", "-5.00"),
        (5, "C", "2024-01-01 10:00:00", "REFUND", "5.00"),
        (6, "D", None, "DEBIT", "5.00"),
    ],
    "B20240102-01": [
        (7, "A", "2024-01-02 10:00:00", "DEBIT", "99.00"),
        (8, "C", "2024-01-02 10:00:00", "DEBIT", "6.00"),
        (9, "E", "2024-01-02 10:00:00", "DEBIT", "0.00"),
        (9, "E", "2024-01-02 10:00:00", "DEBIT", "0.00"),
        (10, "E", "2024-01-02 09:00:00", "DEBIT", "-3.00"),
        (11, None, "2024-01-02 10:00:00", "DEBIT", "7.00"),
    ],
    "B20240103-01": [
        (12, "E", "2024-01-03 10:00:00", "DEBIT", "8.00"),
        (13, "F", "2024-02-03 10:00:00", "DEBIT", "8.00"),
        (14, "B", "2024-01-03 10:00:00", "DEBIT", "-8.00"),
    ],
}


def _ok(r):
    _, tid, ts, typ, amt = r
    checks = [
        tid is not None,
        None if amt is None else float(amt) > 0,
        None if typ is None else typ in ("DEBIT", "CREDIT"),
        None if ts is None else dt.datetime.fromisoformat(ts) <= AS_OF,
    ]
    if any(c is False for c in checks):
        return False
    return True if all(checks) else None


def _model(batches):
    """Sequential insert-only merges, one batch at a time in batch order."""
    clean, held_ids, held_src, appended = {}, set(), set(), {}
    for b in sorted(batches):
        rows = batches[b]
        valid = [r for r in rows if _ok(r) is True]
        for tid in sorted({r[1] for r in valid}):
            if tid in clean:
                continue
            cands = [r for r in valid if r[1] == tid]
            cands.sort(key=lambda r: (r[2] is not None, r[2] or "", r[0]), reverse=True)
            clean[tid] = cands[0][0]
        new_ids = set()
        for r in rows:
            if _ok(r) is False and r[0] not in held_src and (r[1] is None or r[1] not in held_ids):
                appended[r[0]] = b
                new_ids.add(r[1])
        held_src |= set(appended)
        held_ids |= {i for i in new_ids if i is not None}
    return clean, appended


def _land(spark, root, batches):
    for b, rows in batches.items():
        df = spark.createDataFrame([raw_row(*r, batch_id=b) for r in rows], RAW_SCHEMA)
        df.drop("batch_id").coalesce(1).write.mode("overwrite").parquet(f"{root}/batch_id={b}")


def _tmp():
    return tempfile.mkdtemp(prefix="stream-test-")


def test_clean_and_quarantine_streams_follow_the_sequential_model(spark):
    root = _tmp()
    src, clean_out, held_out = f"{root}/raw", f"{root}/clean", f"{root}/held"
    first = {k: BATCHES[k] for k in ["B20240101-01", "B20240102-01"]}
    _land(spark, src, first)
    for start, out in [(raw_batches.start_clean_merge, clean_out), (raw_batches.start_quarantine_merge, held_out)]:
        q = start(spark, src, out, f"{out}-ckpt", as_of=AS_OF, max_files_per_trigger=1)
        q.awaitTermination()
    # a stop, then the third batch lands and the streams restart from their checkpoints
    _land(spark, src, {"B20240103-01": BATCHES["B20240103-01"]})
    for start, out in [(raw_batches.start_clean_merge, clean_out), (raw_batches.start_quarantine_merge, held_out)]:
        start(spark, src, out, f"{out}-ckpt", as_of=AS_OF, max_files_per_trigger=1).awaitTermination()

    want_clean, want_held = _model(BATCHES)
    got_clean = raw_batches.clean_table(spark, clean_out, None).collect()
    assert {r.trans_id for r in got_clean} == set(want_clean)
    assert len(got_clean) == len(want_clean)
    amounts = {r.trans_id: str(r.amount) for r in got_clean}
    assert amounts["A"] == "10.00" and amounts["E"] == "8.00"
    got_held = raw_batches.appended_quarantine(spark, held_out).collect()
    assert sorted(r.src_row_id for r in got_held) == sorted(want_held)


def test_grouping_and_order_of_files_do_not_matter(spark):
    want_clean, want_held = _model(BATCHES)
    for size, turned in ((1, False), (1, True), (None, False)):
        root = _tmp()
        src = f"{root}/raw"
        runs = sorted(BATCHES, reverse=turned)
        for half in (0, 1):  # every batch comes in two files, with a stop between them
            for b in runs:
                part = spark.createDataFrame([raw_row(*r, batch_id=b) for r in BATCHES[b][half::2]], RAW_SCHEMA)
                part.drop("batch_id").coalesce(1).write.mode("append").parquet(f"{src}/batch_id={b}")
            for start, name in ((raw_batches.start_clean_merge, "clean"), (raw_batches.start_quarantine_merge, "held")):
                query = start(spark, src, f"{root}/{name}", f"{root}/{name}-ckpt", as_of=AS_OF, max_files_per_trigger=size)
                query.awaitTermination()
        amounts = {r.trans_id: str(r.amount) for r in raw_batches.clean_table(spark, f"{root}/clean", None).collect()}
        assert set(amounts) == set(want_clean)
        assert amounts["A"] == "10.00" and amounts["C"] == "6.00"
        held = raw_batches.appended_quarantine(spark, f"{root}/held").collect()
        assert sorted(r.src_row_id for r in held) == sorted(want_held)


@pytest.mark.parametrize("turned", [False, True])
def test_compaction_changes_no_result(spark, turned):
    root = _tmp()
    settled = spark.createDataFrame([raw_row(70, "B", "2023-12-01 10:00:00", "DEBIT", "1.00")], RAW_SCHEMA).select(*HELD_COLUMNS)
    nothing = settled.where("false")
    streams = [
        ("clean", raw_batches.start_clean_merge, raw_batches.compact_clean, raw_batches.clean_table),
        ("held", raw_batches.start_quarantine_merge, raw_batches.compact_quarantine, raw_batches.appended_quarantine),
    ]

    def rows(read, out, base):
        return sorted(str(r) for r in read(spark, out, base).collect())

    for half in (0, 1):  # every batch comes in two files; the second round brings known ids again
        for b in sorted(BATCHES, reverse=turned):
            part = spark.createDataFrame([raw_row(*r, batch_id=b) for r in BATCHES[b][half::2] + BATCHES[b][:1]], RAW_SCHEMA)
            part.drop("batch_id").coalesce(1).write.mode("append").parquet(f"{root}/raw/batch_id={b}")
        for name, start, compact, read in streams:
            for kind in ("plain", "merged"):
                out = f"{root}/{name}-{kind}"
                start(spark, f"{root}/raw", out, f"{out}-ckpt", as_of=AS_OF, max_files_per_trigger=1).awaitTermination()
            base = settled if name == "clean" else nothing
            want = rows(read, f"{root}/{name}-plain", base)
            assert rows(read, out, base) == want
            # a compaction that stops while it writes leaves no mark of success
            os.makedirs(f"{out}-generations/000000000999")
            compact(spark, out, base)
            assert rows(read, out, base) == want
            assert not any(step in _plan(read(spark, out, base)) for step in ("Window", "Join"))
            os.rmdir(f"{out}-generations/000000000999")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_replayed_micro_batch_writes_once(spark):
    root = _tmp()
    src, out, ckpt = f"{root}/raw", f"{root}/clean", f"{root}/ckpt"
    _land(spark, src, BATCHES)
    raw_batches.start_clean_merge(spark, src, out, ckpt, as_of=AS_OF, max_files_per_trigger=1).awaitTermination()
    before = sorted(tuple(r) for r in raw_batches.clean_table(spark, out, None).collect())
    # the job stops after the last micro-batch wrote its output but before it was committed
    commits = sorted(int(n) for n in os.listdir(f"{ckpt}/commits") if n.isdigit())
    os.remove(f"{ckpt}/commits/{commits[-1]}")
    crc = f"{ckpt}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    raw_batches.start_clean_merge(spark, src, out, ckpt, as_of=AS_OF, max_files_per_trigger=1).awaitTermination()
    after = sorted(tuple(r) for r in raw_batches.clean_table(spark, out, None).collect())
    assert after == before


# Landing files made up for the test.
FILES = {
    "landing/20240101/txn_000000.csv": [
        "1001,2024-01-01 10:00:00,ACCT1,CUST1,DEBIT,10.00",
        "1001,2024-01-01 10:00:00,ACCT1,CUST1,DEBIT,-1.00",
        "1002,2024-01-01 10:00:00.25,ACCT2,CUST2,CREDIT,\"1,250.00\"",
        ",2024-01-01 10:00:00,ACCT3,CUST3,CREDIT,3.00",
    ],
    "landing/20240102/txn_000001.csv": [
        "1001,2024-01-02 10:00:00,ACCT1,CUST1,CREDIT,4.00",
        " 1003,2024-01-02 10:00:00,ACCT3,CUST3,debit,3.00",
    ],
    "landing/20240103/txn_000002.csv": ["1004,2024-01-03 10:00:00,ACCT4,CUST4,INVALID,NaN"],
}
HEADER = "trans_id,trans_timestamp,acct_number,customer_id,trans_type,amount"


def _write_file(root, name, lines):
    path = f"{root}/{name}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join([HEADER, *lines]) + "\n")


def test_landing_stream_consumes_each_file_once(spark):
    root = _tmp()
    names = sorted(FILES)
    for n in names[:2]:
        _write_file(root, n, FILES[n])
    out, ckpt, archive = f"{root}/out", f"{root}/ckpt", f"{root}/archive"
    glob = f"{root}/landing/*/*.csv"
    landing_files.start_landing_ingest(
        spark, glob, out, ckpt, archive_dir=archive, as_of=AS_OF, max_files_per_trigger=1
    ).awaitTermination()
    _write_file(root, names[2], FILES[names[2]])
    landing_files.start_landing_ingest(
        spark, glob, out, ckpt, archive_dir=archive, as_of=AS_OF, max_files_per_trigger=1
    ).awaitTermination()
    clean = sorted((r.file_name, r.trans_id, str(r.amount)) for r in landing_files.ingested(spark, out).collect())
    # 1001 in the first file: a tie on time, the later line (-1.00) wins and is invalid
    assert clean == [("landing/20240102/txn_000001.csv", "1001", "4.00")]
    held = sorted((r.file_name, r.trans_id or "") for r in landing_files.ingested(spark, out, "quarantine").collect())
    assert held == [
        ("landing/20240101/txn_000000.csv", ""),
        ("landing/20240101/txn_000000.csv", "1001"),
        ("landing/20240102/txn_000001.csv", " 1003"),
        ("landing/20240103/txn_000002.csv", "1004"),
    ]
    log = {r.file_name: r for r in landing_files.file_log(spark, out).collect()}
    assert sorted(log) == names
    assert (log[names[0]].total_records, log[names[0]].failed_records) == (2, 2)
    # files of committed micro-batches are archived when the next one starts, the last ones after the end
    assert [os.path.exists(f"{root}/{n}") for n in names] == [False, False, True]
    landing_files.archive_consumed(spark, out, archive)
    assert [os.path.exists(f"{archive}/{n}") for n in names] == [True] * 3 and not os.path.exists(f"{root}/{names[2]}")


def _uncommit_last(ckpt):
    """What a stop after a micro-batch's output but before its commit leaves behind."""
    last = max(int(n) for n in os.listdir(f"{ckpt}/commits") if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{ckpt}/commits/{name}"):
            os.remove(f"{ckpt}/commits/{name}")


def test_landing_load_keeps_every_text_and_archives_every_file(spark):
    root = _tmp()
    out, ckpt, archive, glob = f"{root}/out", f"{root}/ckpt", f"{root}/archive", f"{root}/landing/*/*.csv"
    # field texts made up for the test
    texts = ["plain", None, " padded ", 'a,"b"', "two\nlines", "back\\slash\\", "\r", "'", "#x", "é", '"', "\n", "NULL"]
    rows = [(t, "2024-01-01 10:00:00.5", t, "C", t, "-1.5") for t in texts] + [("1", "2024-02-30 10:00:00", "", "", "", "1e3")] * 2
    names = ["landing/20240101/a b+c%20.csv", "landing/20240101/d[1].csv", "landing/20240102/only header.csv"]
    content = {}
    for name, part in zip(names, (rows[:7], rows[7:], [])):
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", newline="") as fh:
            csv.writer(fh, lineterminator="\n").writerows([HEADER.split(","), *part])
        with open(f"{root}/{name}", "rb") as fh:
            content[name] = fh.read()

    def run():
        landing_files.start_landing_load(spark, glob, out, ckpt, archive, max_files_per_trigger=1).awaitTermination()

    run()
    _uncommit_last(ckpt)
    run()
    landing_files.archive_consumed(spark, out, archive)
    landing_files.archive_consumed(spark, out, archive)
    for name in names:
        with open(f"{archive}/{name}", "rb") as fh:
            assert fh.read() == content[name]
        assert not os.path.exists(f"{root}/{name}")

    def found():
        return sorted((r.file_name, r.trans_id or "", r.acct_number, r.trans_type, str(r.amount), str(r.trans_timestamp))
                      for r in landing_files.loaded(spark, out).collect())

    want = [(names[i >= 7], t or "", t, t, "-1.50", "2024-01-01 10:00:00.500000") for i, t in enumerate(texts)]
    want += [(names[1], "1", None, None, "None", "None")] * 2
    assert found() == sorted(want)
    # a later run reads only what is new
    _write_file(root, "landing/20240103/e.csv", ["9,2024-01-03 10:00:00,A,C,DEBIT,1"])
    run()
    assert found() == sorted([*want, ("landing/20240103/e.csv", "9", "A", "DEBIT", "1.00", "2024-01-03 10:00:00")])


def test_archiving_never_replaces_a_file(spark):
    root = _tmp()
    for name in ("new", "old"):
        with open(f"{root}/{name}", "w") as fh:
            fh.write(name)
    with pytest.raises(FileExistsError):
        move_file(spark, f"{root}/new", f"{root}/old")
    assert move_file(spark, f"{root}/new", f"{root}/deep/er/new") and not move_file(spark, f"{root}/new", f"{root}/deep/er/new")
    with pytest.raises(FileNotFoundError):
        move_file(spark, f"{root}/none", f"{root}/other")


def test_files_moved_side_by_side_never_replace_each_other(spark):
    root = _tmp()
    for i in range(30):
        with open(f"{root}/{i}", "w") as fh:
            fh.write(str(i))
    move_files(spark, [(f"{root}/{i}", f"{root}/moved/{i}") for i in range(20)])
    assert sorted(int(n) for n in os.listdir(f"{root}/moved") if n.isdigit()) == list(range(20))
    with pytest.raises(FileExistsError):
        move_files(spark, [(f"{root}/{i}", f"{root}/same") for i in range(20, 30)])
    left = [f"{root}/same", *(f"{root}/{i}" for i in range(21, 30))]
    assert [open(name).read() for name in left] == [str(i) for i in range(20, 30)]


def test_archiving_lists_one_micro_batch_only(spark):
    path = f"{_tmp()}/consumed_files"
    for epoch in range(3):
        files = spark.createDataFrame([(f"/landing/{epoch}.csv", f"{epoch}.csv")], landing_files.CONSUMED_FILES_SCHEMA)
        common.write_epoch(files, path, epoch)
    one = common.read_epoch(spark, path, landing_files.CONSUMED_FILES_SCHEMA, 1)
    assert [r.file_name for r in one.collect()] == ["1.csv"] and len(one.inputFiles()) == 1
    assert common.read_epoch(spark, path, landing_files.CONSUMED_FILES_SCHEMA, 7).collect() == []


def test_lines_without_numbers_take_one_pass(spark):
    root = _tmp()
    _write_file(root, "landing/20240101/a.csv", ["1,2024-01-01 10:00:00,A,C,DEBIT,1", "2,,A,C,DEBIT,2"])
    plain = landing.read_lines(spark, f"{root}/landing/*/*.csv", numbered=False)
    counted = landing.read_lines(spark, f"{root}/landing/*/*.csv")
    assert plain.schema.names == counted.schema.names
    assert sorted(map(str, plain.drop("line_no").collect())) == sorted(map(str, counted.drop("line_no").collect()))
    assert _plan(plain).count("FileScan csv") == 1
