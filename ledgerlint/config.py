"""Default parameters of the transaction quality job.

These are the values the job runs with unless a caller passes others: the rule
vocabulary, the health thresholds and the value sets of the stored expectation
suites.
"""

from __future__ import annotations

import datetime as dt

# Transaction types a well-formed row may carry (compared as exact text).
KNOWN_TRANS_TYPES = ("DEBIT", "CREDIT")

# Value sets of the clean-table expectation suite, per column.
CURRENCY_SET = ("INR",)
STATUS_SET = ("SUCCESS", "FAILED")
BANK_SET = ("HDFC", "AXIS", "ICICI", "SBI", "HSBC", "Barclays")

# Range the clean suite allows for amounts (inclusive).
AMOUNT_MIN = 0
AMOUNT_MAX = 1_000_000

# Health thresholds, in percent of failed rows.
TABLE_FAILED_ABOVE = 5.0  # table flow: above this FAILED
TABLE_CRITICAL_ABOVE = 25.0  # table flow: above this CRITICAL
FILE_WARNING_BELOW = 5.0  # file flow: failures below this are a WARNING
GATE_MAX_PCT = 25.0  # the run stops when failures exceed this

# Rows loaded more than this many days after the transaction count as late.
LATE_AFTER_DAYS = 5

# The run clock the bundled tables were produced against.
DEFAULT_AS_OF = dt.datetime(2024, 1, 31, 0, 0, 0)

# Suite names as stored in the specs table.
CLEAN_SUITE = "clean_txn_suite"
RAW_SUITE = "raw_txn_suite"
LANDING_SUITE = "landing_txn_suite"
