"""Account-level fraud analytics on Spark.

The package turns bank transaction extracts into per-account behavioural
features, trains and applies a boosted-tree fraud classifier, ranks accounts
by risk, evaluates the ranking against a watch list and analyses stored
language-model replies. Every operator is a DataFrame transformation (or an
MLlib stage) so that Catalyst plans it and the work runs on the executors.
"""

__all__ = ["schema", "session"]
