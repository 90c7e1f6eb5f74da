"""Batch jobs and reports.

Each takes ``(spark, data_dir, settings)`` and returns a DataFrame. If the result under the default
settings can be expressed in SQL, a ``*_SQL`` reference query follows the function and the tests
compare the two.
"""
