"""Preparing a text corpus for language-model training.

Each module holds one operator over a table of documents (``doc_id``,
``text`` and any other columns):

    quality_rules    learned decision list over text statistics
    packing          fixed-length training sequences with little padding
    token_counts     tokens per document
    decontamination  test items found inside documents
    simhash          near-duplicate groups by SimHash fingerprint
    line_quality     document quality from a model over its lines
    repeated_spans   removal of long passages that occur more than once
    toxicity         weighted phrase grammar
    personal_data    e-mail, address, card and phone spans
    repeated_lines   removal of repeated runs of three lines
    lexical_search   best documents for each of many query texts
    secrets          password, token and key spans
    whitening        embeddings along their leading principal components

``jobs`` applies them to a folder of tables.
"""
