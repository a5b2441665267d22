"""Operators that prepare a text corpus for training language models.

Each module holds one operator as a function from DataFrames to a DataFrame, and a thin job
``(spark, folder) -> DataFrame`` that applies it to a folder of tables.
"""
