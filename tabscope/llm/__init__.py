"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operator over DataFrames; ``jobs`` holds the ready-made
jobs over a folder of Parquet tables.  Nothing else in the library imports
this package.
"""
