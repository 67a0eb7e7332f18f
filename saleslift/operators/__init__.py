"""DataFrame-to-DataFrame steps and the estimators built on Spark aggregates."""
