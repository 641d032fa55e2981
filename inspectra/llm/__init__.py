"""Preparation of text corpora for language-model training: cleaning, deduplication, tokenizing, packing."""
