"""paddock: a PySpark batch analytics library for motor-racing feeds.

It turns dated CSV and JSON deliveries into typed, incrementally maintained
Parquet tables (ingestion with keyed upserts and partition-scoped rewrites),
derives race results, season standings and era-neutral scores from them, and
answers dominance and ranking questions over the result.

Layout:

* ``paddock.sources``   feed declarations and readers (CSV, JSON, Parquet, raw SQL tables)
* ``paddock.functions`` column expressions shared by the jobs
* ``paddock.operators`` row-level changes, row history, storage writes, ranking, load checks
* ``paddock.plans``     ingestion, presentation tables, analyses and exploration queries
* ``paddock.streaming`` delivery folders consumed as a stream
"""

__version__ = "0.1.0"
