"""Preparing text for language-model training: cleaning, deduplicating, sharding, formatting.

Each module holds one operator over DataFrames and a ``*_job(spark, data_dir)``
that runs it over the stored tables. ``hashing`` and ``frames`` are shared by them.
"""
