"""Preparation of web text for language-model training.

Each module holds one operator as a function from DataFrames to a DataFrame
(or a reader and writer of files); ``jobs`` holds the jobs that apply them to
whole tables.
"""
