"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and column names and returns a DataFrame.
Modules also hold the job that applies each operator to a landing folder.
"""
