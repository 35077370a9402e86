"""Named jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

They load the stored tables, derive facts where needed and call the operators with their
default parameters; the operators themselves take DataFrames and typed arguments.
"""
