"""navlake: investment-fund analytics on Spark.

The package keeps a store of open-ended investment funds (a register of active
funds, daily quotes per share, a daily reference rate and a stock-index price
history) and computes returns, growth of one unit, monthly and yearly
performance tables, benchmark comparisons, volatility, Sharpe ratios,
correlations and fuzzy fund-name search for all funds at once.

Layout:

- ``functions``: column expressions (dates, rates, name folding, similarity).
- ``sources``: readers for landed tables, directory listings and raw files.
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``plans``: the ingest runs and analytic pipelines built from the operators.
- ``streaming``: Structured Streaming loaders.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
