"""Corpus preparation for LLM training: deduplication, filtering, data mixing and output formats.

Each operator takes a DataFrame with the columns listed in its docstring, usually `doc_id` and `text`. Unless it
writes files or is documented to drop rows, it preserves all input rows and columns and adds its output columns,
overwriting any with the same name. Ids may be null or duplicated, and empty input produces an empty result.
"""
