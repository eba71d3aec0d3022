"""Training-data preparation: filtering, deduplication, extraction, scoring and packing of text."""
