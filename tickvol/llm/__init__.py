"""Preparation of text corpora for language-model training: archives, deduplication,
extraction, scoring, filtering and mixing over tables of documents and web pages."""
