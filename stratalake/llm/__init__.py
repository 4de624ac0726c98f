"""Training-data operators: filtering, de-duplication, scoring and packing of text corpora."""
