"""Preparing text and vector corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface; ``jobs`` applies
them to whole tables of a folder with production settings.
"""
