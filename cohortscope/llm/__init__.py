"""Preparation of text corpora for language-model training: one Spark job per module."""
