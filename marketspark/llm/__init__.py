"""Preparation of text corpora for language-model training: scoring, filtering,
deduplication, decontamination and mixing, each as a Spark job over a
``documents`` table (doc_id, text, lang, source, n_chars)."""
