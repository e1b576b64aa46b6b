"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general interface on DataFrames, and a job that
applies it to a folder of tables with the parameters used in production.
"""
