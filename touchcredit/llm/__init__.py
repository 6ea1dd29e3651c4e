"""Training-data preparation: cleaning, deduplicating, mixing and packing text corpora."""
