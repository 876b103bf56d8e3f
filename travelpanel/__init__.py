"""County travel-recovery panel built on Spark DataFrames.

The library lands raw travel, vaccination, weather and static county extracts,
cleans and keys them by county and month, joins them into one county-by-month
table (the recovery mart) and reports how travel recovered against its
pre-pandemic level.

Layout:

- ``sources``: raw-table schemas, readers and writers.
- ``functions``: column expressions (keys, dates, shares, labels, parsing).
- ``operators``: DataFrame-to-DataFrame building blocks (versions, seasonal
  comparisons, recovery aggregates, elections, weather reshaping).
- ``plans``: the jobs a user runs; each takes ``(spark, raw_dir)``.
- ``streaming``: continuous landing jobs over Structured Streaming.
"""

__version__ = "0.1.0"
