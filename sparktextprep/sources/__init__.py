"""Readers and writers: tables, split files, text corpora, predictions, cache."""
