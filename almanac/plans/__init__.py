"""Batch jobs. Each takes ``(spark, source)`` and returns a DataFrame.

``source`` is a catalog database or a directory of Parquet tables. Unless documented otherwise, strings are
compared exactly, duplicate rows are counted, and nulls form their own group. Jobs that can be expressed in SQL
have a reference ``.sql`` file of the same name alongside them, and the tests check that the results match.
"""
