"""Preparation of text corpora for training language models.

Deduplication, screening, sharding, tokenising and packing of documents, and
formatting of chat logs, each as Spark jobs.
"""
