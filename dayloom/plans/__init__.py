"""The study's batch jobs.

A job takes a session and the folder of input tables and returns a DataFrame. Jobs that store something also take
``out_dir``; without it they write to a new folder inside the cluster's shared one. A module ``<name>_sql`` states
what the jobs of ``<name>`` return as plain DuckDB SQL, which the tests compare them with.
"""
