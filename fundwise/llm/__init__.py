"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes DataFrames; `queries` applies them to a
folder of tables, and `corpus_pipeline` at the repository top chains several.
"""
