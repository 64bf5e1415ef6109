"""Predefined reports and jobs over a folder of input tables (see `sources.warehouse`).

Every public function here takes ``(spark, folder)`` and returns a DataFrame. Any writes go to
scratch storage; to persist the output, call the job in `leadloom.plans` with a path.

Queries that can be expressed in SQL have an adjacent ``<QUERY>_SQL`` constant: a DuckDB reference
implementation written for clarity rather than scale. The tests compare the two results.
"""
