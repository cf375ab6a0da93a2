"""Operators for preparing text and vector corpora for model training.

Each module is one operator: a function from DataFrames to a DataFrame with its
own parameters, and a function of ``(spark, root)`` that applies it to the tables
under ``root``.
"""
