"""Reference SQL (DuckDB dialect) for ranking and evaluation over the
model-free stand-in score.

Each statement starts from the brute-force feature SQL, scores accounts with
``p = 0.5 * risk_score + 0.5 * high_risk_hour_ratio`` and
``fraud_prob = round_half_even(p, 4)``, and states the result directly
(pairwise counts, plain ``row_number``) so that it checks the distributed
Spark plans independently.
"""

from acctsentry.operators.features_sql import ALL_CTES, STANDIN_PREFIX

_LABELLED = """,
wl AS (SELECT DISTINCT acct_nbr FROM alert_list),
labelled AS (
  SELECT s.acct_nbr, s.fraud_prob, CASE WHEN w.acct_nbr IS NULL THEN 0 ELSE 1 END AS is_fraud
  FROM scored s LEFT JOIN wl w USING (acct_nbr)
)"""

_SETS = """,
wl AS (SELECT DISTINCT acct_nbr FROM alert_list),
flags AS (
  SELECT coalesce(s.acct_nbr, w.acct_nbr) AS acct_nbr, s.acct_nbr IS NOT NULL AS in_u,
    w.acct_nbr IS NOT NULL AS in_a, coalesce(s.fraud_prob > 0.4, false) AS in_p
  FROM scored s FULL OUTER JOIN wl w USING (acct_nbr)
)"""

ACCOUNT_RISK_SQL = STANDIN_PREFIX + """
SELECT acct_nbr, fraud_prob, CAST(p > 0.4 AS INTEGER) AS is_fraud_predicted,
  row_number() OVER (ORDER BY fraud_prob DESC, acct_nbr) AS pos
FROM scored"""

HIGH_RISK_ACCOUNTS_SQL = STANDIN_PREFIX + """
SELECT acct_nbr, fraud_prob, row_number() OVER (ORDER BY fraud_prob DESC, acct_nbr) AS pos
FROM scored WHERE fraud_prob > 0.4"""

RISK_LISTING_SQL = STANDIN_PREFIX + """
SELECT acct_nbr, fraud_prob, CASE WHEN fraud_prob > 0.4 THEN 'Y' ELSE '' END AS y,
  row_number() OVER (ORDER BY fraud_prob DESC, acct_nbr) AS pos
FROM scored"""

PREDICTED_ACCOUNTS_SQL = STANDIN_PREFIX + "\nSELECT DISTINCT acct_nbr FROM scored WHERE fraud_prob > 0.4"

WATCHLIST_ACCOUNTS_SQL = "SELECT DISTINCT acct_nbr FROM alert_list"

FLAG_ROSTER_SQL = STANDIN_PREFIX + """
SELECT r.acct_nbr, CASE WHEN h.acct_nbr IS NULL THEN '' ELSE 'Y' END AS y
FROM answer_roster r
LEFT JOIN (SELECT DISTINCT acct_nbr FROM scored WHERE fraud_prob > 0.4) h USING (acct_nbr)"""

ACCOUNT_CONFUSION_SQL = STANDIN_PREFIX + _SETS + """
SELECT count(*) FILTER (WHERE in_a AND in_p) AS true_positives,
  count(*) FILTER (WHERE in_p AND NOT in_a) AS false_positives,
  count(*) FILTER (WHERE in_a AND NOT in_p) AS false_negatives,
  count(*) FILTER (WHERE in_u AND NOT in_a AND NOT in_p) AS true_negatives,
  count(*) FILTER (WHERE in_u) AS total_accounts,
  count(*) FILTER (WHERE in_a) AS actual_fraud_accounts,
  count(*) FILTER (WHERE in_p) AS predicted_fraud_accounts
FROM flags"""

ACCOUNT_METRICS_SQL = STANDIN_PREFIX + _SETS + """,
c AS (
  SELECT count(*) FILTER (WHERE in_a AND in_p) AS tp, count(*) FILTER (WHERE in_p AND NOT in_a) AS fp,
    count(*) FILTER (WHERE in_a AND NOT in_p) AS fn FROM flags
),
m AS (
  SELECT CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c
)
SELECT precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1_score
FROM m"""

ERROR_SAMPLES_SQL = STANDIN_PREFIX + _SETS + """,
kinds AS (
  SELECT 'missed' AS kind, acct_nbr FROM flags WHERE in_a AND NOT in_p
  UNION ALL SELECT 'false_alarm', acct_nbr FROM flags WHERE in_p AND NOT in_a
),
numbered AS (
  SELECT kind, acct_nbr, row_number() OVER (PARTITION BY kind ORDER BY acct_nbr) AS pos,
    count(*) OVER (PARTITION BY kind) AS total
  FROM kinds
)
SELECT kind, CAST(pos AS INTEGER) AS pos, acct_nbr, total - least(total, 10) AS remaining
FROM numbered WHERE pos <= 10"""

CLASSIFICATION_METRICS_SQL = STANDIN_PREFIX + _LABELLED + """,
c AS (
  SELECT count(*) FILTER (WHERE fraud_prob <= 0.4 AND is_fraud = 0) AS tn,
    count(*) FILTER (WHERE fraud_prob > 0.4 AND is_fraud = 0) AS fp,
    count(*) FILTER (WHERE fraud_prob <= 0.4 AND is_fraud = 1) AS fn,
    count(*) FILTER (WHERE fraud_prob > 0.4 AND is_fraud = 1) AS tp
  FROM labelled
),
m AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c
)
SELECT tn, fp, fn, tp,
  CASE WHEN tn + fp + fn + tp = 0 THEN 0.0 ELSE (tp + tn) / (tn + fp + fn + tp) END AS accuracy,
  precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m"""

ROC_AUC_SQL = STANDIN_PREFIX + _LABELLED + """,
pos AS (SELECT fraud_prob FROM labelled WHERE is_fraud = 1),
neg AS (SELECT fraud_prob FROM labelled WHERE is_fraud = 0),
pairs AS (
  SELECT sum(CASE WHEN p.fraud_prob > n.fraud_prob THEN 1.0 WHEN p.fraud_prob = n.fraud_prob THEN 0.5 ELSE 0 END)
    AS good FROM pos p, neg n
)
SELECT CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0
    THEN good / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc,
  (SELECT count(*) FROM pos) AS n_pos, (SELECT count(*) FROM neg) AS n_neg
FROM pairs"""

PR_CURVE_SQL = STANDIN_PREFIX + _LABELLED + """,
thr AS (SELECT DISTINCT fraud_prob AS threshold FROM labelled),
c AS (
  SELECT thr.threshold, count(*) FILTER (WHERE l.is_fraud = 1) AS tp, count(*) AS k,
    (SELECT count(*) FROM labelled WHERE is_fraud = 1) AS all_pos
  FROM thr JOIN labelled l ON l.fraud_prob >= thr.threshold GROUP BY thr.threshold
),
m AS (
  SELECT threshold, tp / k AS precision, CASE WHEN all_pos = 0 THEN 0.0 ELSE tp / all_pos END AS recall FROM c
)
SELECT threshold, precision, recall, 2 * precision * recall / (precision + recall + 1e-8) AS f1 FROM m"""

BEST_F1_THRESHOLD_SQL = PR_CURVE_SQL.replace(
    "\nSELECT threshold, precision, recall, 2 * precision * recall / (precision + recall + 1e-8) AS f1 FROM m",
    """,
curve AS (SELECT threshold, 2 * precision * recall / (precision + recall + 1e-8) AS f1 FROM m),
best AS (SELECT threshold, f1 AS curve_f1 FROM curve ORDER BY f1 DESC, threshold ASC LIMIT 1),
cnt AS (
  SELECT b.threshold, b.curve_f1,
    count(*) FILTER (WHERE l.fraud_prob > b.threshold AND l.is_fraud = 1) AS tp,
    count(*) FILTER (WHERE l.fraud_prob > b.threshold AND l.is_fraud = 0) AS fp,
    count(*) FILTER (WHERE l.fraud_prob <= b.threshold AND l.is_fraud = 1) AS fn
  FROM best b, labelled l GROUP BY b.threshold, b.curve_f1
),
pm AS (
  SELECT threshold, curve_f1, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM cnt
)
SELECT threshold, curve_f1, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM pm""",
)

_SUMMARY_COLS = """count(fraud_prob) AS count, avg(fraud_prob) AS mean, stddev_samp(fraud_prob) AS std,
  min(fraud_prob) AS min, quantile_cont(fraud_prob, 0.25) AS q25, quantile_cont(fraud_prob, 0.5) AS median,
  quantile_cont(fraud_prob, 0.75) AS q75, max(fraud_prob) AS max"""

SCORE_SUMMARY_SQL = STANDIN_PREFIX + "\nSELECT " + _SUMMARY_COLS + " FROM scored"

SCORE_SUMMARY_BY_CLASS_SQL = STANDIN_PREFIX + _LABELLED + """,
classes AS (SELECT true AS on_watchlist UNION ALL SELECT false)
SELECT c.on_watchlist, count(l.fraud_prob) AS count, avg(l.fraud_prob) AS mean,
  stddev_samp(l.fraud_prob) AS std, min(l.fraud_prob) AS min, quantile_cont(l.fraud_prob, 0.25) AS q25,
  quantile_cont(l.fraud_prob, 0.5) AS median, quantile_cont(l.fraud_prob, 0.75) AS q75, max(l.fraud_prob) AS max
FROM classes c LEFT JOIN labelled l ON (l.is_fraud = 1) = c.on_watchlist
GROUP BY c.on_watchlist"""

TOP_RISK_ACCOUNTS_RULES_SQL = "WITH " + ALL_CTES + """
SELECT CAST(pos AS INTEGER) AS pos, acct_nbr, risk_score FROM (
  SELECT acct_nbr, risk_score, row_number() OVER (ORDER BY risk_score DESC, acct_nbr) AS pos
  FROM risk WHERE risk_score IS NOT NULL
) WHERE pos <= 10"""

LABEL_FROM_WATCHLIST_SQL = """
SELECT t.row_id, t.acct_nbr,
  CASE WHEN t.acct_nbr IN (SELECT acct_nbr FROM alert_list) THEN 1 ELSE 0 END AS is_fraud
FROM txn_detail t"""
