"""Operators that prepare documents for language-model training.

Each module holds one operator over plain DataFrames; ``queries`` applies them to the
``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables of a folder.
"""
