"""Jobs that read a directory of raw tables, apply operators and publish the results.

Every public job takes a SparkSession and the source directory, and returns a DataFrame.
"""
