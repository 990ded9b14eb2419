"""Preparation of language-model training data on Spark.

Each module holds one operator over documents, web pages or embeddings:
byte-pair encoding, URL filtering over the link graph, packaged web archives,
a ledger of quality rules, near-duplicate search for vectors and for texts,
licence recognition, removal of repeated passages, language identification,
mixing of sources, fill-in-the-middle texts, token counts, and whitening of
embeddings.  ``queries`` applies them to whole tables.
"""
