"""Batch jobs, from stored tables to stored tables.

Every job takes a session and the folder of imported tables, publishes what it changes in one release,
and returns a DataFrame that shows the outcome. Jobs given the same ``store_dir`` build on each other.
"""
