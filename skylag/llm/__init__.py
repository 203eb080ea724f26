"""Training corpus preparation: filtering, deduplication, tokenization and sequence packing."""
