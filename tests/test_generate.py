"""Generated batches: the same rows at any partition count, recomputable outside Spark."""

import duckdb

from ledgerlint.sources.generate import generate_raw_batch, generate_transactions
from tests.helpers import normalized_rows


def _h(name):
    return f"('0x' || substr(md5('7:{name}:' || CAST(range AS VARCHAR)), 1, 8))::BIGINT"


TABLE_SQL = f"""
SELECT concat_ws('-', substr(md5('7:trans_id:' || range), 1, 8), substr(md5('7:trans_id:' || range), 9, 4),
                 substr(md5('7:trans_id:' || range), 13, 4), substr(md5('7:trans_id:' || range), 17, 4),
                 substr(md5('7:trans_id:' || range), 21, 12)) AS trans_id,
       TIMESTAMP '2024-01-31 00:00:00' - to_days(CAST({_h('days')} % 6 AS INTEGER)) AS trans_timestamp,
       'ACCT' || CAST(100000 + {_h('acct')} % 900000 AS VARCHAR) AS acct_number,
       'CUST' || CAST(1000 + {_h('cust')} % 9000 AS VARCHAR) AS customer_id,
       ['DEBIT', 'CREDIT'][1 + {_h('type')} % 2] AS trans_type,
       CAST(-500 + {_h('amount')} % 10501 AS DECIMAL(18,2)) AS amount,
       'INR' AS currency,
       ['HDFC', 'ICICI'][1 + {_h('sender')} % 2] AS sender_bank,
       ['SBI', 'AXIS'][1 + {_h('receiver')} % 2] AS receiver_bank,
       CASE WHEN {_h('status')} % 100 < 70 THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       DATE '2024-01-31' AS load_date
FROM range(0, 3000)
"""

FILE_SQL = f"""
SELECT CAST(1000 + {_h('trans_id')} % 9000 AS VARCHAR) AS trans_id,
       TIMESTAMP '2024-01-31 00:00:00' - to_days(CAST({_h('days')} % 6 AS INTEGER)) AS trans_timestamp,
       'ACCT' || CAST(100000 + {_h('acct')} % 900000 AS VARCHAR) AS acct_number,
       'CUST' || CAST(1000 + {_h('cust')} % 9000 AS VARCHAR) AS customer_id,
       ['DEBIT', 'CREDIT', 'INVALID'][1 + {_h('type')} % 3] AS trans_type,
       {_h('amount')} AS h
FROM range(0, 3000)
"""


def test_table_shape_matches_independent_sql(spark):
    got = generate_transactions(spark, 3000, seed=7, shape="table", partitions=3).collect()
    want = duckdb.connect().execute(TABLE_SQL).fetchall()
    assert normalized_rows(got) == normalized_rows(want)


def test_file_shape_matches_independent_sql(spark):
    got = generate_transactions(spark, 3000, seed=7, shape="file", partitions=5).collect()
    want = duckdb.connect().execute(FILE_SQL).fetchall()
    assert [tuple(r)[:5] for r in got] == [r[:5] for r in want]
    for r, w in zip(got, want):
        exact = -500 + 10500 * w[5] / 2**32
        assert abs(float(r.amount) - exact) <= 0.005 + 1e-9
    ids = {r.trans_id for r in got}
    assert len(ids) < len(got)  # ids collide, as landing files do


def test_rows_do_not_depend_on_partitions(spark):
    a = generate_raw_batch(spark, 2000, "B20240131-01", seed=3, partitions=1).collect()
    b = generate_raw_batch(spark, 2000, "B20240131-01", seed=3, partitions=7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sorted(r.src_row_id for r in a) == list(range(2000))
