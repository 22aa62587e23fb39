"""Preparing text for training language models: cleaning, deduplication, tokenizing and sharding."""
