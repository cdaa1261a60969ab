"""The jobs, by subject.

In each subject, ``jobs`` has the entry points, which take a session and the folder of input
tables. The other modules hold the logic as functions from DataFrames to DataFrames. A ``.sql``
file states a result a second time, plainly and for DuckDB; the tests compare the two.
"""
