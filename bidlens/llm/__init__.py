"""Preparing text corpora for training: scoring, deduplication, decontamination, mixing, sharding.

Each module holds one operator over DataFrames; :mod:`bidlens.llm.jobs` applies
them to the tables of a folder.
"""
