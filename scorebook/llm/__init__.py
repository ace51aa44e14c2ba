"""Operators that turn raw web documents into language-model training data.

Every operator takes and returns DataFrames; ``queries`` applies each of them
to the tables of a folder. Nothing else in the library imports this package.
"""
