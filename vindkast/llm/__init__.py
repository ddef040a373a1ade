"""Preparing text corpora for language-model training: duplicate removal, quality and
safety filters, web archives, source mixing and sequence packing."""
