"""Scriptorium: a Spark-native warehouse load for scholarly-work metadata.

Raw work records (nested, as a bibliographic source returns them) are selected
by subject, type and creation day, landed as JSON batches, flattened into a
deduplicated author dimension and appended as an article fact table with
generated surrogate keys and data-quality checks.

Subpackages:

* ``functions`` – column expressions (trimming, date parsing, slugs, tokens).
* ``operators`` – DataFrame-to-DataFrame steps (filters, explode, dedupe,
  anti joins, surrogate keys, checks and audits).
* ``sources`` – JSON landing files, the Parquet warehouse and JDBC tables.
* ``plans`` – the end-to-end loads: extract, stage, merge, append, backfill.
* ``streaming`` – Structured Streaming ingestion and landing monitoring.
* ``jobs`` – ready-made jobs that take a session and a folder of tables.
"""

__version__ = "0.1.0"
