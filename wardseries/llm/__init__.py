"""Operators that turn crawled text into language-model training data.

Each module holds one operator on plain DataFrames and the thin job that
applies it to a folder of tables. Arrow batches carry text to numpy where
Spark has no expression for the work; Spark does all partitioning and
shuffling. Nothing else in the library imports this package.
"""
