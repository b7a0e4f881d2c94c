"""Preparation of text corpora: filtering, near-duplicates, mixing and sharding."""
