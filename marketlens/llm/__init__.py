"""Operators that prepare text and embeddings for training language models, as Spark jobs.

Each module holds one operator with its own general interface, and the function of ``(spark, root)`` that applies it
to the whole of its table under ``root``. Nothing outside this subpackage imports it.
"""
