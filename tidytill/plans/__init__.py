"""Jobs and reports for retail orders, with one package per subject area.

In each package, ``queries`` contains the entry points that take a SparkSession and a data
directory. The other modules operate on DataFrames.
"""
