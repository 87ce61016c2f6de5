"""Operators for preparing large text corpora: deduplication, filtering, mixing, sharding and tokenization."""
