"""Preparation of text for training language models: deduplication, filtering, extraction, encoding and archives."""
