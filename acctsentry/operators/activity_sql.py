"""DuckDB statements of the activity reports, written the direct way."""

NEW_COUNTERPARTY_ACTIVITY_SQL = """
WITH january AS (
  SELECT acct_nbr, own_trans_acct,
         NOT EXISTS (SELECT 1 FROM txn_detail e WHERE e.acct_nbr = t.acct_nbr AND e.own_trans_acct = t.own_trans_acct AND e.tx_date <= 20088) AS is_new,
         own_trans_acct NOT IN (SELECT acct_nbr FROM acct_list) AS elsewhere
  FROM txn_detail t WHERE own_trans_acct IS NOT NULL AND tx_date >= 20089)
SELECT acct_nbr, count(*) AS transfers, count(DISTINCT own_trans_acct) FILTER (is_new) AS new_counterparties,
       avg(is_new::INT) AS new_counterparty_ratio, avg(elsewhere::INT) AS cross_bank_ratio, avg((is_new AND elsewhere)::INT) AS new_cross_bank_ratio
FROM january GROUP BY acct_nbr"""

DORMANT_REACTIVATION_WATCH_SQL = """
WITH months AS (
  SELECT acct_nbr,
         count(*) FILTER (tx_date <= 20088) AS dec_rows, count(*) FILTER (tx_date >= 20089) AS jan_rows,
         coalesce(round_even(sum(tx_amt::DECIMAL(18, 2)) FILTER (tx_date <= 20088), 2), 0)::DOUBLE AS dec_amount,
         coalesce(round_even(sum(tx_amt::DECIMAL(18, 2)) FILTER (tx_date >= 20089), 2), 0)::DOUBLE AS jan_amount,
         count(*) FILTER (tx_date <= 20088 AND channel_code IN (15, 17, 18)) AS dec_risky,
         count(*) FILTER (tx_date >= 20089 AND channel_code IN (15, 17, 18)) AS jan_risky
  FROM txn_detail GROUP BY acct_nbr),
jumps AS (
  SELECT *, jan_rows > 2 * dec_rows AS rows_jump, jan_amount > 2 * greatest(dec_amount, 0) AS amount_jump, jan_risky > 2 * dec_risky AS risky_jump,
         (SELECT max(cancel_no_contact) FROM acct_list a WHERE a.acct_nbr = months.acct_nbr AND snap_ym = 202412) = 0 AS newly_reactivated
  FROM months WHERE acct_nbr IN (SELECT acct_nbr FROM acct_list WHERE cancel_no_contact = 1))
SELECT * FROM jumps WHERE rows_jump OR amount_jump OR risky_jump"""

INFLOW_AGAINST_INCOME_PEERS_SQL = """
WITH inflows AS (
  SELECT acct_nbr, coalesce(sum(tx_amt::DECIMAL(18, 2)) FILTER (drcr = 1), 0)::DOUBLE AS inflow
  FROM txn_detail WHERE tx_date >= 20089 GROUP BY acct_nbr),
levels AS (
  SELECT acct_nbr, inflow, (
    SELECT max(yearlyincomelevel) FROM cust_profile c
    WHERE c.snap_ym = 202501 AND c.cust_id IN (SELECT cust_id FROM acct_list a WHERE a.acct_nbr = inflows.acct_nbr AND a.snap_ym = 202501)
  ) AS yearlyincomelevel
  FROM inflows)
SELECT acct_nbr, yearlyincomelevel, inflow, count(*) OVER peers AS peer_accounts, median(inflow) OVER peers AS peer_median,
       CASE WHEN count(*) OVER peers > 1
            THEN (rank() OVER (PARTITION BY yearlyincomelevel ORDER BY inflow) - 1) / (count(*) OVER peers - 1) END AS share_below
FROM levels WINDOW peers AS (PARTITION BY yearlyincomelevel)"""

# Lists as text, to compare them with the report's arrays.
REPORTED_ACCOUNT_CASE_FILES_SQL = """
WITH reports AS (SELECT acct_nbr, min(data_dt) AS first_report_day, count(DISTINCT data_dt) AS report_days FROM alert_list GROUP BY acct_nbr),
paid AS (
  SELECT acct_nbr, own_trans_acct, coalesce(sum(tx_amt::DECIMAL(18, 2)), 0)::DOUBLE AS amount
  FROM txn_detail WHERE drcr = 0 AND own_trans_acct IS NOT NULL GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY acct_nbr ORDER BY amount DESC, own_trans_acct) AS place FROM paid)
SELECT acct_nbr, first_report_day, report_days,
       (SELECT coalesce(sum(tx_amt::DECIMAL(18, 2)), 0)::DOUBLE FROM txn_detail t WHERE t.acct_nbr = r.acct_nbr AND drcr = 1 AND tx_date <= first_report_day) AS in_before,
       (SELECT coalesce(sum(tx_amt::DECIMAL(18, 2)), 0)::DOUBLE FROM txn_detail t WHERE t.acct_nbr = r.acct_nbr AND drcr = 0 AND tx_date <= first_report_day) AS out_before,
       (SELECT coalesce(sum(tx_amt::DECIMAL(18, 2)), 0)::DOUBLE FROM txn_detail t WHERE t.acct_nbr = r.acct_nbr AND drcr = 1 AND tx_date > first_report_day) AS in_after,
       (SELECT coalesce(sum(tx_amt::DECIMAL(18, 2)), 0)::DOUBLE FROM txn_detail t WHERE t.acct_nbr = r.acct_nbr AND drcr = 0 AND tx_date > first_report_day) AS out_after,
       coalesce((SELECT string_agg(own_trans_acct || '=' || round(amount * 100)::BIGINT, ';' ORDER BY place) FROM best b WHERE b.acct_nbr = r.acct_nbr AND place <= 5), '') AS top_recipients,
       coalesce((SELECT string_agg(DISTINCT o.acct_nbr, ';' ORDER BY o.acct_nbr) FROM acct_list a JOIN acct_list o USING (cust_id)
                 WHERE a.acct_nbr = r.acct_nbr AND o.acct_nbr <> r.acct_nbr), '') AS other_accounts
FROM reports r"""
