"""Column types inferred over all rows: one late odd value decides."""

import datetime as dt
import os

from ledgerlint.operators import inference
from ledgerlint.sources import landing

# Values made up for the test, with the type of each.
VALUES = {
    "empty": [None, ""],
    "bigint": ["0", "-5", "007", "9223372036854775807"],
    "double": ["1.5", "-0.25", "NaN", "9223372036854775808", "-10.0"],
    "timestamp": ["2024-02-29 00:00:00", "2024-01-01 23:59:59.123456"],
    "string": ["1e3", " 1", "1.", ".5", "nan", "+1", "1,250.00", "2023-02-29 00:00:00", "2024-01-01", "1\n", "٣", "--1"],
}


def test_each_value_has_one_type(spark):
    rows = [(i, v, kind) for kind, values in VALUES.items() for i, v in enumerate(values)]
    frame = spark.createDataFrame(rows, "i int, v string, kind string")
    got = frame.select("v", "kind", inference.value_type(frame.v).alias("got")).where("kind <> got").collect()
    assert got == []


def test_a_late_value_widens_the_column(spark, tmp_path):
    # landing files made up for the test; only the very last line has an amount that is no number
    head = "trans_id,trans_timestamp,acct_number,customer_id,trans_type,amount\n"
    lines = "".join(f"{i},2024-01-01 10:00:00,{i}.5,,DEBIT,{i}\n" for i in range(5000))
    for name, text in (("a.csv", lines), ("b.csv", '7,2024-01-02 10:00:00.5,8,,CREDIT,"1,250.00"\n')):
        os.makedirs(tmp_path / name[0])
        (tmp_path / name[0] / name).write_text(head + text)
    numbers = landing.read_csv(spark, f"{tmp_path}/a", infer=True)
    assert [t for _, t in numbers.dtypes] == ["bigint", "timestamp_ntz", "double", "string", "string", "bigint"]
    both = landing.read_csv(spark, str(tmp_path), infer=True)
    assert [t for _, t in both.dtypes] == ["bigint", "timestamp_ntz", "double", "string", "string", "string"]
    last = both.where("trans_type = 'CREDIT'").collect()
    assert [tuple(r) for r in last] == [(7, dt.datetime(2024, 1, 2, 10, 0, 0, 500000), 8.0, None, "CREDIT", "1,250.00")]
