"""Preparing text corpora for language-model training.

Each module is one operator over DataFrames; :mod:`wardlens.llm.jobs` applies
them to the tables of a data folder.
"""
