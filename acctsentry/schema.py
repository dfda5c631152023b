"""Declared schemas and names of the bank extract tables.

Columns are declared, never inferred: inference costs a scan and guesses
wrong for codes that look numeric.
"""

from __future__ import annotations

from pyspark.sql import types as T

ACCT = "acct_nbr"
CUST = "cust_id"
ROW_ID = "row_id"

# Day numbers count days since 1970-01-01.  The December extract holds every
# booking up to 2024-12-31 (late November postings included); the January
# extract starts on 2025-01-01.
DECEMBER_LAST_DAY = 20088
JANUARY_FIRST_DAY = 20089
DECEMBER_SNAPSHOT = 202412
JANUARY_SNAPSHOT = 202501

TXN_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("acct_nbr", T.StringType()),
        T.StructField("cust_id", T.StringType()),
        T.StructField("tx_date", T.IntegerType()),
        T.StructField("tx_time", T.IntegerType()),
        T.StructField("drcr", T.IntegerType()),
        T.StructField("tx_amt", T.DoubleType()),
        T.StructField("pb_bal", T.DoubleType()),
        T.StructField("own_trans_acct", T.StringType()),
        T.StructField("own_trans_id", T.StringType()),
        T.StructField("channel_code", T.IntegerType()),
        T.StructField("trn_code", T.IntegerType()),
        T.StructField("branch_no", T.StringType()),
        T.StructField("emp_no", T.StringType()),
        T.StructField("mb_check", T.IntegerType()),
        T.StructField("eb_check", T.IntegerType()),
        T.StructField("same_number_ip", T.IntegerType()),
        T.StructField("same_number_uuid", T.IntegerType()),
        T.StructField("day_of_week", T.StringType()),
    ]
)
TXN_COLUMNS = [f.name for f in TXN_SCHEMA.fields]

ACCT_SCHEMA = T.StructType(
    [
        T.StructField("acct_nbr", T.StringType()),
        T.StructField("cust_id", T.StringType()),
        T.StructField("cancel_no_contact", T.IntegerType()),
        T.StructField("is_digital", T.IntegerType()),
        T.StructField("acct_open_dt", T.IntegerType()),
        T.StructField("snap_ym", T.IntegerType()),
    ]
)

CUST_SCHEMA = T.StructType(
    [
        T.StructField("cust_id", T.StringType()),
        T.StructField("aum_amt", T.StringType()),
        T.StructField("date_of_birth", T.IntegerType()),
        T.StructField("yearlyincomelevel", T.IntegerType()),
        T.StructField("cnty_cd", T.IntegerType()),
        T.StructField("snap_ym", T.IntegerType()),
    ]
)

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("cust_id", T.StringType()),
        T.StructField("acct_nbr", T.StringType()),
        T.StructField("data_dt", T.IntegerType()),
    ]
)

REPLY_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Columns the feature generator reads from a prepared transaction table.
FEATURE_INPUT_TYPES = {
    "acct_nbr": T.StringType(),
    "tx_date": T.IntegerType(),
    "tx_time": T.IntegerType(),
    "tx_amt": T.DoubleType(),
    "pb_bal": T.DoubleType(),
    "own_trans_acct": T.StringType(),
    "channel_code": T.IntegerType(),
    "same_number_ip": T.IntegerType(),
    "same_number_uuid": T.IntegerType(),
    "cancel_no_contact": T.IntegerType(),
    "is_digital": T.IntegerType(),
}
LABEL = "is_fraud"

# The 32 account features, in output order, with their types.
FEATURE_TYPES = [
    ("avg_tx_amount", T.DoubleType()),
    ("std_tx_amount", T.DoubleType()),
    ("max_tx_amount", T.DoubleType()),
    ("min_tx_amount", T.DoubleType()),
    ("total_tx_amount", T.DoubleType()),
    ("avg_balance", T.DoubleType()),
    ("min_balance", T.DoubleType()),
    ("large_tx_ratio", T.DoubleType()),
    ("balance_usage_ratio", T.DoubleType()),
    ("high_risk_hour_ratio", T.DoubleType()),
    ("high_risk_hour_count", T.LongType()),
    ("avg_tx_interval_hours", T.DoubleType()),
    ("std_tx_interval_hours", T.DoubleType()),
    ("min_tx_interval_hours", T.DoubleType()),
    ("avg_daily_tx_count", T.DoubleType()),
    ("std_daily_tx_count", T.DoubleType()),
    ("high_risk_channel_ratio", T.DoubleType()),
    ("high_risk_channel_count", T.LongType()),
    ("channel_diversity", T.LongType()),
    ("main_channel", T.IntegerType()),
    ("channel_change_ratio", T.DoubleType()),
    ("unique_counterparties", T.LongType()),
    ("total_transactions", T.LongType()),
    ("top_counterparty_ratio", T.DoubleType()),
    ("counterparty_diversity_ratio", T.DoubleType()),
    ("total_ip_reuse", T.LongType()),
    ("max_ip_reuse", T.LongType()),
    ("total_uuid_reuse", T.LongType()),
    ("max_uuid_reuse", T.LongType()),
    ("has_cancel_no_contact", T.LongType()),
    ("digital_service_ratio", T.DoubleType()),
    ("risk_score", T.DoubleType()),
]
FEATURES = [name for name, _ in FEATURE_TYPES]

# Rows of the reply analysis, as written and read back.
ANALYSIS_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("is_error", T.BooleanType()),
        T.StructField("error", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("char_count", T.IntegerType()),
        T.StructField("token_estimate", T.LongType()),
        T.StructField("positive_count", T.IntegerType()),
        T.StructField("negative_count", T.IntegerType()),
        T.StructField("sentiment_score", T.DoubleType()),
        T.StructField("sentiment_label", T.StringType()),
        T.StructField("raw_payload", T.StringType()),
    ]
)

# The account risk listing file: account, rounded score, 'Y' or ''.
RISK_LISTING_SCHEMA = "acct_nbr string, fraud_prob double, y string"
