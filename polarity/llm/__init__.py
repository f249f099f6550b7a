"""Preparing training data for language models: filtering, deduplication, mixing and token output.

Each module holds one operator over a DataFrame of documents (or conversations
or vectors); :mod:`polarity.llm.queries` applies them to whole tables.
"""
