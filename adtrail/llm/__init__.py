"""Operators for preparing text, chat and embedding tables as language-model training data.

Filtering: ``toxicity``, ``language``, ``quality``, ``licenses``. Deduplication: ``lines``
(repeated lines), ``simhash`` (near-copies of documents), ``vectors`` (near-copies of
embeddings). Preparation: ``decontamination`` (benchmark passages), ``tokens`` (byte-level
BPE) and ``chat`` (conversation formatting). ``jobs`` applies each to a folder of tables.
"""
