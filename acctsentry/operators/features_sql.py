"""Reference SQL (DuckDB dialect) for the account features.

These statements state the features the direct way, with row-level windows
over each account's ordered transactions, and serve as an independent check
of the pre-aggregated Spark plans in :mod:`acctsentry.operators.features`.
They read the tables ``txn_detail`` and ``acct_list``.
"""

# Half-to-even rounding of an exact ratio of integers n / d (d > 0) to a
# whole number, written out with a non-negative remainder and floor division.
def _half_even(n: str, d: str) -> str:
    r = f"((({n}) % ({d}) + ({d})) % ({d}))"
    q = f"((({n}) - {r}) // ({d}))"
    return f"({q} + CASE WHEN 2 * {r} > ({d}) THEN 1 WHEN 2 * {r} = ({d}) AND {q} % 2 <> 0 THEN 1 ELSE 0 END)"


def _r2(x: str) -> str:
    return f"round_even(({x}) * 100, 0) / 100"


def _r4(x: str) -> str:
    return f"round_even(({x}) * 10000, 0) / 10000"


ROWS_CTE = """
t AS (
  SELECT *, CASE WHEN tx_date <= 20088 THEN 202412 ELSE 202501 END AS snap_ym
  FROM txn_detail
),
snap AS (
  SELECT acct_nbr, snap_ym, any_value(cancel_no_contact) AS cancel_no_contact,
         any_value(is_digital) AS is_digital
  FROM (SELECT DISTINCT * FROM acct_list) GROUP BY acct_nbr, snap_ym
),
tf AS (
  SELECT t.*, s.cancel_no_contact, s.is_digital
  FROM t LEFT JOIN snap s ON t.acct_nbr = s.acct_nbr AND t.snap_ym = s.snap_ym
)"""

AMOUNT_CTE = f"""
amt AS (
  SELECT acct_nbr,
    CAST(sum(CAST(round(tx_amt * 100) AS BIGINT)) AS BIGINT) AS s_amt,
    count(tx_amt) AS n_amt,
    CAST(sum(CAST(round(pb_bal * 100) AS BIGINT)) AS BIGINT) AS s_bal,
    count(pb_bal) AS n_bal,
    stddev_samp(tx_amt) AS sd_amt, max(tx_amt) AS mx_amt, min(tx_amt) AS mn_amt,
    min(pb_bal) AS mn_bal, count(*) AS n
  FROM tf GROUP BY acct_nbr
),
amount_stats AS (
  SELECT acct_nbr,
    CASE WHEN n_amt > 0 THEN ({_half_even('s_amt', 'n_amt')}) / 100.0 END AS avg_tx_amount,
    {_r2('sd_amt')} AS std_tx_amount,
    {_r2('mx_amt')} AS max_tx_amount,
    {_r2('mn_amt')} AS min_tx_amount,
    coalesce(s_amt, 0) / 100.0 AS total_tx_amount,
    CASE WHEN n_bal > 0 THEN ({_half_even('s_bal', 'n_bal')}) / 100.0 END AS avg_balance,
    {_r2('mn_bal')} AS min_balance,
    n
  FROM amt
)"""

LARGE_CTE = """
large AS (
  SELECT tf.acct_nbr,
    CASE WHEN a.avg_tx_amount IS NULL THEN 0.0
         ELSE count(*) FILTER (WHERE tf.tx_amt > 2 * a.avg_tx_amount) / count(*) END AS large_tx_ratio
  FROM tf JOIN amount_stats a USING (acct_nbr)
  GROUP BY tf.acct_nbr, a.avg_tx_amount
)"""

TIME_CTE = f"""
ordered AS (
  SELECT acct_nbr, tx_date, row_id, channel_code,
    24 * (tx_date - lag(tx_date) OVER (PARTITION BY acct_nbr ORDER BY tx_date, row_id)) AS gap,
    lag(channel_code) OVER (PARTITION BY acct_nbr ORDER BY tx_date, row_id) AS prev_ch,
    row_number() OVER (PARTITION BY acct_nbr ORDER BY tx_date, row_id) AS rn
  FROM tf
),
gaps AS (
  SELECT acct_nbr,
    CASE WHEN count(gap) > 0 THEN ({_half_even('CAST(sum(gap) AS BIGINT) * 100', 'count(gap)')}) / 100.0 END
      AS avg_tx_interval_hours,
    {_r2('stddev_samp(gap)')} AS std_tx_interval_hours,
    {_r2('min(gap)')} AS min_tx_interval_hours,
    avg(CASE WHEN rn = 1 OR prev_ch IS NULL OR channel_code IS NULL OR prev_ch <> channel_code
             THEN 1.0 ELSE 0.0 END) AS channel_change_ratio
  FROM ordered GROUP BY acct_nbr
),
daily_counts AS (
  SELECT acct_nbr, tx_date, count(*) AS c FROM tf GROUP BY acct_nbr, tx_date
),
daily AS (
  SELECT acct_nbr,
    ({_half_even('CAST(sum(c) AS BIGINT) * 100', 'count(*)')}) / 100.0 AS avg_daily_tx_count,
    {_r2('stddev_samp(c)')} AS std_daily_tx_count
  FROM daily_counts GROUP BY acct_nbr
),
night AS (
  SELECT acct_nbr,
    count(*) FILTER (WHERE tx_time IN (0, 1, 2, 3, 4, 5)) / count(*) AS high_risk_hour_ratio,
    count(*) FILTER (WHERE tx_time IN (0, 1, 2, 3, 4, 5)) AS high_risk_hour_count
  FROM tf GROUP BY acct_nbr
)"""

CHANNEL_CTE = """
chan_counts AS (
  SELECT acct_nbr, channel_code, count(*) AS c,
    row_number() OVER (PARTITION BY acct_nbr ORDER BY count(*) DESC, channel_code) AS pick
  FROM tf WHERE channel_code IS NOT NULL GROUP BY acct_nbr, channel_code
),
chan AS (
  SELECT tf.acct_nbr,
    count(*) FILTER (WHERE CAST(channel_code AS VARCHAR) IN ('15', '17', '18')) / count(*)
      AS high_risk_channel_ratio,
    count(*) FILTER (WHERE CAST(channel_code AS VARCHAR) IN ('15', '17', '18')) AS high_risk_channel_count,
    count(DISTINCT channel_code) AS channel_diversity
  FROM tf GROUP BY tf.acct_nbr
),
main_chan AS (
  SELECT acct_nbr, channel_code AS main_channel FROM chan_counts WHERE pick = 1
)"""

COUNTERPARTY_CTE = f"""
cp_counts AS (
  SELECT acct_nbr, own_trans_acct, count(*) AS c FROM tf
  WHERE own_trans_acct IS NOT NULL GROUP BY acct_nbr, own_trans_acct
),
cp AS (
  SELECT a.acct_nbr,
    coalesce(count(DISTINCT c.own_trans_acct), 0) AS unique_counterparties,
    coalesce(sum(c.c), 0) AS total_transactions,
    max(c.c) / sum(c.c) AS top_counterparty_ratio,
    {_r4('count(DISTINCT c.own_trans_acct) / sum(c.c)')} AS counterparty_diversity_ratio
  FROM (SELECT DISTINCT acct_nbr FROM tf) a LEFT JOIN cp_counts c USING (acct_nbr)
  GROUP BY a.acct_nbr
)"""

RISK_CTE = """
risk AS (
  SELECT acct_nbr,
    coalesce(sum(same_number_ip), 0) AS total_ip_reuse, max(same_number_ip) AS max_ip_reuse,
    coalesce(sum(same_number_uuid), 0) AS total_uuid_reuse, max(same_number_uuid) AS max_uuid_reuse,
    max(cancel_no_contact) AS has_cancel_no_contact,
    avg(is_digital) AS digital_service_ratio,
    0.3 * max(CASE WHEN same_number_ip = 1 THEN 1 ELSE 0 END)
      + 0.3 * max(CASE WHEN same_number_uuid = 1 THEN 1 ELSE 0 END)
      + 0.2 * max(cancel_no_contact)
      + 0.2 * CASE WHEN avg(is_digital) > 0.8 THEN 1 ELSE 0 END AS risk_score
  FROM tf GROUP BY acct_nbr
)"""

ALL_CTES = ",".join([ROWS_CTE, AMOUNT_CTE, LARGE_CTE, TIME_CTE, CHANNEL_CTE, COUNTERPARTY_CTE, RISK_CTE])

FEATURE_SELECT = f"""
SELECT a.acct_nbr,
  coalesce(a.avg_tx_amount, 0) AS avg_tx_amount, coalesce(a.std_tx_amount, 0) AS std_tx_amount,
  coalesce(a.max_tx_amount, 0) AS max_tx_amount, coalesce(a.min_tx_amount, 0) AS min_tx_amount,
  coalesce(a.total_tx_amount, 0) AS total_tx_amount, coalesce(a.avg_balance, 0) AS avg_balance,
  coalesce(a.min_balance, 0) AS min_balance, coalesce(l.large_tx_ratio, 0) AS large_tx_ratio,
  coalesce({_r4('a.total_tx_amount / nullif(a.avg_balance + 1, 0)')}, 0) AS balance_usage_ratio,
  coalesce(nt.high_risk_hour_ratio, 0) AS high_risk_hour_ratio,
  coalesce(nt.high_risk_hour_count, 0) AS high_risk_hour_count,
  coalesce(g.avg_tx_interval_hours, 0) AS avg_tx_interval_hours,
  coalesce(g.std_tx_interval_hours, 0) AS std_tx_interval_hours,
  coalesce(g.min_tx_interval_hours, 0) AS min_tx_interval_hours,
  coalesce(d.avg_daily_tx_count, 0) AS avg_daily_tx_count,
  coalesce(d.std_daily_tx_count, 0) AS std_daily_tx_count,
  coalesce(ch.high_risk_channel_ratio, 0) AS high_risk_channel_ratio,
  coalesce(ch.high_risk_channel_count, 0) AS high_risk_channel_count,
  coalesce(ch.channel_diversity, 0) AS channel_diversity,
  coalesce(mc.main_channel, 0) AS main_channel,
  coalesce(g.channel_change_ratio, 0) AS channel_change_ratio,
  coalesce(cp.unique_counterparties, 0) AS unique_counterparties,
  coalesce(cp.total_transactions, 0) AS total_transactions,
  coalesce(cp.top_counterparty_ratio, 0) AS top_counterparty_ratio,
  coalesce(cp.counterparty_diversity_ratio, 0) AS counterparty_diversity_ratio,
  coalesce(r.total_ip_reuse, 0) AS total_ip_reuse, coalesce(r.max_ip_reuse, 0) AS max_ip_reuse,
  coalesce(r.total_uuid_reuse, 0) AS total_uuid_reuse, coalesce(r.max_uuid_reuse, 0) AS max_uuid_reuse,
  coalesce(r.has_cancel_no_contact, 0) AS has_cancel_no_contact,
  coalesce(r.digital_service_ratio, 0) AS digital_service_ratio,
  coalesce(r.risk_score, 0) AS risk_score
FROM amount_stats a
LEFT JOIN large l USING (acct_nbr) LEFT JOIN night nt USING (acct_nbr) LEFT JOIN gaps g USING (acct_nbr)
LEFT JOIN daily d USING (acct_nbr) LEFT JOIN chan ch USING (acct_nbr) LEFT JOIN main_chan mc USING (acct_nbr)
LEFT JOIN cp USING (acct_nbr) LEFT JOIN risk r USING (acct_nbr)"""

ACCOUNT_FEATURES_SQL = "WITH " + ALL_CTES + FEATURE_SELECT

# The rule-based stand-in score used wherever a fixed score replaces the model.
STANDIN_SCORES_CTE = (
    "features AS (" + FEATURE_SELECT + "),\n"
    "scored AS (SELECT acct_nbr, 0.5 * risk_score + 0.5 * high_risk_hour_ratio AS p, "
    + _r4("0.5 * risk_score + 0.5 * high_risk_hour_ratio")
    + " AS fraud_prob FROM features)"
)
STANDIN_PREFIX = "WITH " + ALL_CTES + ",\n" + STANDIN_SCORES_CTE

AMOUNT_STATS_SQL = (
    "WITH " + ROWS_CTE + "," + AMOUNT_CTE + "\nSELECT acct_nbr, avg_tx_amount, std_tx_amount, max_tx_amount, "
    "min_tx_amount, total_tx_amount, avg_balance, min_balance FROM amount_stats"
)

BALANCE_USAGE_SQL = (
    "WITH " + ROWS_CTE + "," + AMOUNT_CTE + "\nSELECT acct_nbr, total_tx_amount, avg_balance, "
    + _r4("total_tx_amount / nullif(avg_balance + 1, 0)")
    + " AS balance_usage_ratio FROM amount_stats"
)

LARGE_TX_RATIO_SQL = "WITH " + ROWS_CTE + "," + AMOUNT_CTE + "," + LARGE_CTE + "\nSELECT acct_nbr, large_tx_ratio FROM large"

_T = "WITH " + ROWS_CTE + "," + TIME_CTE + "\n"
NIGHT_ACTIVITY_SQL = _T + "SELECT acct_nbr, high_risk_hour_ratio, high_risk_hour_count FROM night"
TX_INTERVALS_SQL = (
    _T + "SELECT acct_nbr, avg_tx_interval_hours, std_tx_interval_hours, min_tx_interval_hours FROM gaps"
)
DAILY_FREQUENCY_SQL = _T + "SELECT acct_nbr, avg_daily_tx_count, std_daily_tx_count FROM daily"
CHANNEL_SWITCH_RATIO_SQL = _T + "SELECT acct_nbr, channel_change_ratio FROM gaps"

_C = "WITH " + ROWS_CTE + "," + CHANNEL_CTE + "\n"
RISKY_CHANNEL_USAGE_SQL = _C + "SELECT acct_nbr, high_risk_channel_ratio, high_risk_channel_count FROM chan"
CHANNEL_DIVERSITY_SQL = _C + "SELECT acct_nbr, channel_diversity FROM chan"
MAIN_CHANNEL_SQL = (
    _C + "SELECT c.acct_nbr, m.main_channel FROM chan c LEFT JOIN main_chan m USING (acct_nbr)"
)

_P = "WITH " + ROWS_CTE + "," + COUNTERPARTY_CTE + "\n"
COUNTERPARTY_COUNTS_SQL = _P + "SELECT acct_nbr, unique_counterparties, total_transactions FROM cp"
TOP_COUNTERPARTY_SHARE_SQL = _P + "SELECT acct_nbr, top_counterparty_ratio FROM cp"
COUNTERPARTY_DIVERSITY_SQL = (
    _P + "SELECT acct_nbr, unique_counterparties, total_transactions, counterparty_diversity_ratio FROM cp"
)

_R = "WITH " + ROWS_CTE + "," + RISK_CTE + "\n"
DEVICE_REUSE_SQL = _R + "SELECT acct_nbr, total_ip_reuse, max_ip_reuse, total_uuid_reuse, max_uuid_reuse FROM risk"
ACCOUNT_MARKERS_SQL = _R + "SELECT acct_nbr, has_cancel_no_contact, digital_service_ratio FROM risk"
RISK_SCORE_SQL = _R + "SELECT acct_nbr, has_cancel_no_contact, digital_service_ratio, risk_score FROM risk"

AMOUNT_ZSCORE_SQL = """
WITH s AS (
  SELECT acct_nbr, avg(tx_amt) AS m, stddev_samp(tx_amt) AS sd FROM txn_detail GROUP BY acct_nbr
)
SELECT t.row_id, t.acct_nbr, t.tx_amt,
  (t.tx_amt - s.m) / CASE WHEN s.sd = 0 THEN 1 ELSE s.sd END AS amount_zscore
FROM txn_detail t JOIN s USING (acct_nbr)"""

EXPAND_FEATURES_SQL = (
    "WITH " + ALL_CTES + ",\nfeatures AS (" + FEATURE_SELECT + ")\n"
    "SELECT t.row_id, f.* FROM txn_detail t JOIN features f USING (acct_nbr)"
)

NORMALIZE_TIME_SQL = """
SELECT row_id, acct_nbr, CAST(DATE '1970-01-01' + tx_date * INTERVAL 1 DAY AS DATE) AS tx_day,
  CAST(tx_time AS INTEGER) AS hour
FROM txn_detail"""

APPROX_COUNTERPARTY_COUNTS_SQL = _P + (
    "SELECT acct_nbr, unique_counterparties AS approx_unique_counterparties, total_transactions FROM cp"
)
