"""Reference SQL (DuckDB dialect) for the label statistics of the model
jobs, computed over the transaction rows themselves."""

from acctsentry import schema as S
from acctsentry.operators.features_sql import ALL_CTES, ROWS_CTE, FEATURE_SELECT

CLASS_BALANCE_SQL = """
WITH l AS (SELECT DISTINCT acct_nbr FROM alert_list),
r AS (
  SELECT CAST(l.acct_nbr IS NOT NULL AS INTEGER) AS is_fraud
  FROM txn_detail t LEFT JOIN l ON t.acct_nbr = l.acct_nbr WHERE t.tx_date <= 20088
)
SELECT is_fraud, count(*) AS row_count, count(*) / (SELECT count(*) FROM r) AS share FROM r GROUP BY is_fraud"""

# Features over the December rows only, every row carrying its account's
# features and label; the correlation is taken over those rows.
_DECEMBER_CTES = ALL_CTES.replace(ROWS_CTE, ROWS_CTE.replace("FROM txn_detail", "FROM txn_detail WHERE tx_date <= 20088"))
_FEATURE_LIST = ", ".join(S.FEATURES)

LABEL_CORRELATION_SQL = (
    "WITH " + _DECEMBER_CTES + ",\nfeatures AS (" + FEATURE_SELECT + "),\n"
    + f"""l AS (SELECT DISTINCT acct_nbr FROM alert_list),
r AS (
  SELECT f.*, CAST(l.acct_nbr IS NOT NULL AS DOUBLE) AS y
  FROM txn_detail t JOIN features f ON t.acct_nbr = f.acct_nbr LEFT JOIN l ON t.acct_nbr = l.acct_nbr
  WHERE t.tx_date <= 20088
),
u AS (UNPIVOT (SELECT y, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in S.FEATURES)} FROM r)
      ON {_FEATURE_LIST} INTO NAME feature VALUE x),
c AS (
  SELECT feature, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN abs(corr(x, y)) END AS abs_correlation
  FROM u GROUP BY feature
)
SELECT feature, abs_correlation,
  CAST(row_number() OVER (ORDER BY abs_correlation DESC NULLS LAST, feature) AS INTEGER) AS rank
FROM c"""
)

LEAKAGE_SCREEN_SQL = (
    "SELECT feature, abs_correlation FROM (" + LABEL_CORRELATION_SQL + ") WHERE abs_correlation > 0.9"
)
