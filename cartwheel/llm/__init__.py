"""Preparing text corpora for language-model training: search, sharding, packing, duplicate
removal, quality and likelihood scoring, tokenisation and secret scanning.

Every operator takes DataFrames and works on whole tables; the ``*_job(spark, root)`` functions
read the tables from a folder of Parquet files and return a compact digest of the result.
"""
