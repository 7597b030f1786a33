"""Operators that prepare web text for language-model training.

Each module holds one operator as functions from DataFrames to a DataFrame;
``jobs`` applies them to a folder of tables.  Nothing else in the library
imports this package.
"""
