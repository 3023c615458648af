"""Operators that prepare text for training language models: deduplication, leak and
secret detection, scoring, token accounting, packing and chat formatting.

Every operator takes DataFrames and returns DataFrames. `queries` applies each of them
to the tables of one folder.
"""
