"""Text-corpus preparation: search, scoring, deduplication, mixing and token output.

Each module holds one operator on DataFrames with its own interface, and a job
``job(spark, data_dir) -> DataFrame`` that applies it to a stored table.
A document is known by its ``doc_id``.
"""
