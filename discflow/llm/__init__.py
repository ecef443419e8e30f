"""Operators for preparing language-model training text.

Each module holds one operator with its general interface and a query
function taking ``(spark, data_dir)``, which applies it to the whole
``documents``, ``embeddings`` or ``conversations`` table of that folder.
Nothing outside this package imports it.
"""
