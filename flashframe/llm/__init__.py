"""Preparing text corpora for training language models: cleaning, deduplication, packing.

Every operator takes and returns DataFrames. The functions that take ``(spark, tables_dir)``
apply an operator to a folder's stored ``documents``, ``embeddings`` or ``conversations``.
"""
