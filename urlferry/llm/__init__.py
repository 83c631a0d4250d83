"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames: URL filtering, chat formatting,
secret scanning, source mixing, quality and toxicity scoring, quality rules,
main-text extraction, vector search and compression, near-duplicate grouping,
benchmark decontamination and importance resampling. Functions named ``*_from_tables`` apply an operator to a
folder of Parquet tables.
"""
