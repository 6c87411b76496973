"""Generic operators for DataFrames and stored tables, independent of the retail domain."""
