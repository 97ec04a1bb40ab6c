"""Built-in queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write data use an isolated workspace, so they never modify their input or affect one another.
"""
