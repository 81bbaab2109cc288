"""Corpus preparation for LLM training: filtering, deduplication, tokenization and sharding.

Operators take DataFrames and resolve input columns by name, such as `doc_id` and `text`. Null text
is treated as an empty string. When an operator passes its input columns through, an output column
overwrites any input column of the same name. No other column names are reserved.
"""
