"""Preparation of training text: quality, duplicates, packing and formatting.

Every module holds one operator over ``documents``-like DataFrames;
``queries`` holds the ready-made jobs over a folder of source tables.
"""
