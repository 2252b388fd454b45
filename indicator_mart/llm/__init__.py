"""Operators that turn a crawled text corpus into training data.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
``documents`` and ``embeddings`` tables of a storage root.
"""
