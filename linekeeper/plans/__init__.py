"""Batch jobs.

Each takes a session and the location of the input tables, and returns its result as a DataFrame.
Jobs that write also take ``out_dir``. A module ending in ``_sql`` states the results of its
neighbour's jobs in plain DuckDB SQL, which the tests compare with the jobs.
"""
