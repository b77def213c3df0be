"""Predefined queries. Each takes a SparkSession and a data folder and returns a DataFrame.

The data folder holds the input tables as `<name>.parquet`. Queries that write data use a new folder
under the cluster's checkpoint directory. To choose the output location, call the underlying job in
`tillmark.plans` or `tillmark.streaming` directly.
"""
