"""Spark jobs, organized by domain.

Each job is a function that takes `(spark, data_dir)`, reads tables from that directory and returns a DataFrame. All
other parameters are optional. Jobs that write tables accept `store_dir`; if it is omitted, the tables are temporary.
"""
