"""Statistical models fitted with Spark over all trades or all minute returns."""
