"""LLM training data preparation: text extraction, filtering, deduplication and mixing.

Each operator is a DataFrame transformation. Its module also defines ``run(spark, data_dir)``,
which applies it to a data directory.
"""
