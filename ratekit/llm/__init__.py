"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out) and one job of ``(spark, data_dir)`` that applies it to its
stored table and returns a checkable digest per row.
"""
