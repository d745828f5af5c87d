"""Jobs that prepare text corpora for training language models.

Each module holds one operator with a general interface (DataFrames and
parameters in, a DataFrame out) and the query that applies it to a folder of
tables.  ``tokens`` and ``clusters`` are shared by several operators.
"""
