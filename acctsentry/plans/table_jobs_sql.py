"""Reference SQL (DuckDB dialect) for the table jobs, stated row by row
over the extract tables as an independent check of the Spark plans."""

from acctsentry.operators.evaluation_sql import STANDIN_PREFIX

_TXN_COLUMNS = (
    "acct_nbr, cust_id, tx_date, tx_time, drcr, tx_amt, pb_bal, own_trans_acct, own_trans_id, channel_code, "
    "trn_code, branch_no, emp_no, mb_check, eb_check, same_number_ip, same_number_uuid, day_of_week"
)

# Passing rows of the raw extract: an account that is not blank, a booking
# day, and an hour that is null or within 0..23.
INGEST_TRANSACTIONS_SQL = """
SELECT * FROM txn_detail
WHERE NOT (acct_nbr IS NULL OR regexp_matches(acct_nbr, '^\\s*$') OR tx_date IS NULL
           OR (tx_time IS NOT NULL AND (tx_time < 0 OR tx_time > 23)))"""

# One line per group of rows equal in every column but row_id.
DEDUPE_RESENT_TRANSACTIONS_SQL = f"""
SELECT min(row_id) AS row_id, {_TXN_COLUMNS}
FROM txn_detail GROUP BY {_TXN_COLUMNS}"""

# Customer rows per (cust_id, snap_ym) with the amount parsed from its text;
# a key whose rows disagree after parsing keeps null values.
_PARSED_AUM = "CASE WHEN regexp_matches(regexp_replace(aum_amt, '[\\s,]', '', 'g'), '^[+-]?[0-9]+$') " \
    "THEN TRY_CAST(regexp_replace(aum_amt, '[\\s,]', '', 'g') AS BIGINT) END"
CUSTOMER_CTE = f"""
cp AS (
  SELECT cust_id, snap_ym, {_PARSED_AUM} AS aum_amt, date_of_birth, yearlyincomelevel, cnty_cd FROM cust_profile
),
cg AS (
  SELECT cust_id, snap_ym, count(*) AS row_count,
    count(DISTINCT concat_ws('|', coalesce(CAST(aum_amt AS VARCHAR), 'N'), coalesce(CAST(date_of_birth AS VARCHAR), 'N'),
      coalesce(CAST(yearlyincomelevel AS VARCHAR), 'N'), coalesce(CAST(cnty_cd AS VARCHAR), 'N'))) > 1 AS conflict,
    max(aum_amt) AS aum_amt, max(date_of_birth) AS date_of_birth, max(yearlyincomelevel) AS yearlyincomelevel,
    max(cnty_cd) AS cnty_cd
  FROM cp GROUP BY cust_id, snap_ym
),
c AS (
  SELECT cust_id, snap_ym,
    CASE WHEN NOT conflict THEN aum_amt END AS aum_amt, CASE WHEN NOT conflict THEN date_of_birth END AS date_of_birth,
    CASE WHEN NOT conflict THEN yearlyincomelevel END AS yearlyincomelevel,
    CASE WHEN NOT conflict THEN cnty_cd END AS cnty_cd, conflict, row_count
  FROM cg
)"""

CUSTOMER_SNAPSHOT_CLEANSE_SQL = "WITH " + CUSTOMER_CTE + """
SELECT cust_id, snap_ym, aum_amt, date_of_birth, yearlyincomelevel, cnty_cd, conflict, row_count FROM c"""

_ASSEMBLE = "WITH " + CUSTOMER_CTE + """,
a AS (SELECT DISTINCT acct_nbr, snap_ym, cancel_no_contact, is_digital, acct_open_dt FROM acct_list),
t AS (SELECT *, CASE WHEN tx_date <= 20088 THEN 202412 ELSE 202501 END AS _ym FROM txn_detail)
SELECT t.* EXCLUDE (_ym), a.cancel_no_contact, a.is_digital, a.acct_open_dt, c.aum_amt, c.date_of_birth,
  c.yearlyincomelevel, c.cnty_cd{label}
FROM t
LEFT JOIN a ON t.acct_nbr = a.acct_nbr AND t._ym = a.snap_ym
LEFT JOIN c ON t.cust_id = c.cust_id AND t._ym = c.snap_ym{label_join}"""

ASSEMBLE_TRANSACTIONS_SQL = _ASSEMBLE.format(label="", label_join="")

PREPARE_TRAINING_TABLE_SQL = _ASSEMBLE.format(
    label=", CAST(l.acct_nbr IS NOT NULL AS INTEGER) AS is_fraud",
    label_join="\nLEFT JOIN (SELECT DISTINCT acct_nbr FROM alert_list) l ON t.acct_nbr = l.acct_nbr\n"
    "WHERE t.tx_date <= 20088",
)

DATASET_PROFILE_SQL = """
SELECT 'all' AS scope, count(*) AS row_count, CAST(19 AS INTEGER) AS column_count,
  count(DISTINCT acct_nbr) AS account_count FROM txn_detail
UNION ALL
SELECT '202412', count(*), 19, count(DISTINCT acct_nbr) FROM txn_detail WHERE tx_date <= 20088
UNION ALL
SELECT '202501', count(*), 19, count(DISTINCT acct_nbr) FROM txn_detail WHERE tx_date >= 20089"""

CATEGORY_CODES_SQL = """
WITH d AS (SELECT * FROM txn_detail WHERE tx_date <= 20088),
b AS (
  SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT branch_no AS v FROM d WHERE branch_no IS NOT NULL)
),
w AS (
  SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT day_of_week AS v FROM d WHERE day_of_week IS NOT NULL)
)
SELECT t.row_id, CAST(coalesce(b.code, -1) AS INTEGER) AS branch_code,
  CAST(coalesce(w.code, -1) AS INTEGER) AS weekday_code
FROM txn_detail t LEFT JOIN b ON t.branch_no = b.v LEFT JOIN w ON t.day_of_week = w.v
WHERE t.tx_date >= 20089"""

CSV_SINK_SQL = STANDIN_PREFIX + """
SELECT acct_nbr, fraud_prob, CASE WHEN fraud_prob > 0.4 THEN 'Y' ELSE '' END AS y
FROM scored ORDER BY fraud_prob DESC, acct_nbr"""

STREAM_RISK_INDICATORS_SQL = """
WITH s AS (SELECT DISTINCT acct_nbr, snap_ym, cancel_no_contact FROM acct_list),
t AS (SELECT *, CASE WHEN tx_date <= 20088 THEN 202412 ELSE 202501 END AS snap_ym FROM txn_detail)
SELECT t.acct_nbr, count(*) AS total_rows, sum(same_number_ip) AS total_ip_reuse,
  CAST(max(same_number_ip) AS INTEGER) AS max_ip_reuse, sum(same_number_uuid) AS total_uuid_reuse,
  CAST(max(same_number_uuid) AS INTEGER) AS max_uuid_reuse,
  count(*) FILTER (WHERE tx_time BETWEEN 0 AND 5) AS night_count,
  count(*) FILTER (WHERE channel_code IN (15, 17, 18)) AS risky_channel_count,
  CAST(max(s.cancel_no_contact) AS INTEGER) AS has_cancel_no_contact
FROM t LEFT JOIN s ON t.acct_nbr = s.acct_nbr AND t.snap_ym = s.snap_ym
GROUP BY t.acct_nbr"""
