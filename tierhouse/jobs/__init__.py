"""Jobs that replay archived deliveries through the load pipelines.

Each job takes `(spark, source)`, where `source` is the archive directory, and returns its result. Jobs write to
a temporary warehouse, so changes can be tested against historical data without affecting any environment.
Each module has a `*_sql.py` counterpart with DuckDB reference queries that the tests compare its results against.
"""
