"""Operators that turn raw text and chat logs into language-model training data.

Each module holds one operator over DataFrames; ``queries`` binds them to the
tables of a data folder with production parameters. Nothing else in the
library imports this package.
"""
