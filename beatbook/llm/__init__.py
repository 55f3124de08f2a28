"""Training-data operators: cleaning, deduplication, labelling and mixing of text corpora."""
