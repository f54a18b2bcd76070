"""Preparing documents, embeddings and conversations for model training.

Each module holds one operator (a function from DataFrames to a DataFrame with
its own parameters) and one ready-made job ``(spark, folder) -> DataFrame``
that applies it to the standard tables ``documents``, ``labels``,
``benchmark``, ``embeddings`` and ``conversations``.
"""
