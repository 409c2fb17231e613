"""marketspark: daily market bars, technical indicators, cross-market features
and hidden Markov regime labels as composable Spark DataFrame jobs.

Every public function takes and returns DataFrames (or Columns); nothing pulls
table data to the driver. Sub-packages:

- ``sources``   reading and writing the bar, feed, model and CSV tables
- ``functions`` column helpers (null-safe arithmetic, windows, EWMA)
- ``operators`` indicators, cross-market features, ingest rules, regimes
- ``plans``     end-to-end jobs built from the operators
- ``streaming`` Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
