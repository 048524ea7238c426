"""Corpus preparation for language-model training: filtering, deduplication, packing and formatting.

Every operator takes a DataFrame and returns a lazy one. Python runs only
inside Arrow batches, over rows that Spark has partitioned; whatever must be
shared between jobs is a Parquet table under the session's checkpoint folder.
"""
