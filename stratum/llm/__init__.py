"""Operators for preparing language-model training data from large text collections.

Each module holds one operator over Spark DataFrames: benchmark decontamination, secret
scanning, sequence packing, near-duplicate embeddings, token counts, repeated lines,
language identification, near-duplicate texts, licence notices, legacy web archives, equal
texts, manifests and ranked search.
``queries`` applies them to the tables of a folder.
"""
