"""SQL spellings of the row rules, shared by the SQL statements of the reports' results.

They mirror :func:`ledgerlint.functions.rules.transaction_rules` with the
default run clock.
"""

AS_OF_SQL = "TIMESTAMP '2024-01-31 00:00:00'"

# The four rules combined with three-valued AND: TRUE valid, FALSE invalid, NULL undecided.
OK_SQL = (
    "(trans_id IS NOT NULL AND amount > 0 AND trans_type IN ('DEBIT', 'CREDIT') "
    f"AND trans_timestamp <= {AS_OF_SQL})"
)

RAW_COLUMNS_SQL = (
    "src_row_id, batch_id, trans_id, trans_timestamp, acct_number, customer_id, trans_type, "
    "amount, currency, sender_bank, receiver_bank, status, load_date, processed_flag"
)

TXN_COLUMNS_SQL = (
    "trans_id, trans_timestamp, acct_number, customer_id, trans_type, amount, currency, "
    "sender_bank, receiver_bank, status, load_date"
)

# Latest version first: newest time with NULL times last, then the greatest landing row id.
LATEST_ORDER_SQL = "trans_timestamp DESC NULLS LAST, src_row_id DESC"

PENDING_SQL = "processed_flag IS NOT DISTINCT FROM false"

TABLE_STATUS_SQL = (
    "CASE WHEN failure_pct > 25 THEN 'CRITICAL' WHEN failure_pct > 5 THEN 'FAILED' ELSE 'SUCCESS' END"
)
TABLE_CATEGORY_SQL = "CASE WHEN failure_pct > 5 THEN 'DATA_QUALITY' END"
FILE_STATUS_SQL = (
    "CASE WHEN failed_records = 0 THEN 'SUCCESS' WHEN failure_pct < 5 THEN 'WARNING' ELSE 'FAILED' END"
)
FILE_CATEGORY_SQL = (
    "CASE WHEN failed_records = 0 THEN 'NONE' WHEN failure_pct < 5 THEN 'MINOR_DATA_ISSUES' "
    "ELSE 'MAJOR_DATA_FAILURE' END"
)
PCT_SQL = "COALESCE(100.0::DOUBLE * failed_records / NULLIF(total_records, 0), 0.0)"
