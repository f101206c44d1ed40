"""Preparation of text corpora for language-model training.

Every module holds one operator: quality scoring, perplexity rules, line and
document deduplication, source mixing, packing, sharding, web archives, chat
preference records and exact vector search. Operators take and return
DataFrames; ``jobs`` applies them to a folder of tables.
"""
