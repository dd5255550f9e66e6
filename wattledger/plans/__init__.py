"""The batch jobs. Each takes a session and the folder of input tables, and returns its result.

A job that writes also takes ``output_dir``; without one it writes to a new folder in the
cluster's shared folder. Beside each module stands a ``*_sql`` module that states the same results
in DuckDB's SQL, as an independent definition to test them against.
"""
