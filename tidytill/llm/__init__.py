"""Preprocessing of text corpora and crawled pages for language model training.

Document operators read the ``doc_id`` and ``text`` columns. Spark handles partitioning, joins and
aggregation; each task processes text as NumPy arrays in batches of a few megabytes.
Nothing else in the library depends on this package.
"""
