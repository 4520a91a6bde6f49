"""Jobs that turn a document corpus into training data: cleaning, deduplication, mixing, packing and search."""
