"""Telco lakehouse on Spark.

A library of DataFrame operators and jobs for messy mobile-telecom customer data:
validate landed JSON records, keep them in an audited bronze table, flatten them
into typed silver tables, clean and deduplicate those into a customer dimension
with five child tables, check their quality, and publish business marts.

Layout:

- ``functions``: column expressions (title case, date shapes, decimals, keys, JSON types).
- ``sources``: reading tables and JSON files, dictionaries, versioned table storage.
- ``operators``: DataFrame -> DataFrame steps (validation, silver, cleaning, marts, checks).
- ``plans``: whole jobs over a folder of tables, each taking ``(spark, tables_dir)``.
- ``streaming``: the bronze load and validation counts as Structured Streaming jobs.
"""

__version__ = "0.1.0"
