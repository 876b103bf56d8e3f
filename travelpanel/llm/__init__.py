"""Operators for preparing language-model training data on Spark.

Each module holds one operator over DataFrames; ``queries`` applies them to
the tables of a data folder.
"""
