"""Operators that prepare text, web pages and vectors for training language models.

Each module holds one operator over DataFrames and, at its end, the job of
``(spark, root)`` that applies it to a table of a data folder.
"""
