"""Preparing text for training language models.

Language identification, duplicate removal (whole texts, near copies, repeated
passages, near-identical vectors), licence recognition, source mixing,
sharding, packing and tokenised storage. Each module holds one operator;
``jobs`` applies them to a folder of stored tables.
"""
