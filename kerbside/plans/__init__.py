"""The datasets, as functions of input DataFrames."""
