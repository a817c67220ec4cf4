"""Training-corpus operators: counting, packing, deduplication, filtering and text extraction."""
