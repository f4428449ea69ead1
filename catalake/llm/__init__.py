"""Operators for preparing language-model training corpora on Spark.

Each module holds one operator as a function from DataFrames to DataFrames. ``jobs`` applies them
to the tables of a folder. Documents are rows with an id and a text; every operator reads whole
texts and treats a null text as an empty one unless its docstring says otherwise.
"""
