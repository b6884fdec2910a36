"""Preparation of language-model training data: search, chat formatting,
tokenisation, filtering, near-duplicate detection and source mixing.
"""
