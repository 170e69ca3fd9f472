"""Operators for preparing language-model training text at scale.

Every operator takes DataFrames and column names and returns a DataFrame;
``jobs`` applies each one to whole tables.  Nothing else in the library
imports this subpackage.
"""
