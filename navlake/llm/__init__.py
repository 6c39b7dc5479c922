"""Preparation of text corpora for language-model training: de-duplication, filtering, search and packing."""
