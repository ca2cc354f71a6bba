"""Preparing text corpora for language-model training: mixing, de-duplication, screening and token files."""
