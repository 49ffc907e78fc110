"""Jobs that prepare text and embeddings as language-model training data.

Each module holds one operator: decontamination, near-duplicate documents,
repeated passages, token storage, near-duplicate vectors, sequence packing,
chat formatting, web archives, URL rules and toxicity scores.  Nothing else in
the library imports this package.
"""
