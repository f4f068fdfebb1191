"""Training-data operators: cleaning, deduplicating, labelling, encoding and packing text documents."""
