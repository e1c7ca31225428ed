"""Operators that prepare text corpora and vectors for training language models on Spark.

Each module holds one operator as a function from DataFrames to a DataFrame; ``jobs`` applies them
to a folder of tables. Working tables go to the shared folder named by ``spark.checkpoint.dir``.
"""
