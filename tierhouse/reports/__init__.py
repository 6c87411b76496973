"""Dashboards and audits over an archive of deliveries.

Each report takes `(spark, source)`, where `source` is an archive directory or a `StoredArchive`. Each module has
a companion `*_sql.py` reference implementation in plain DuckDB SQL, which defines the exact results the tests expect.
"""
