"""Text-corpus preparation for language-model training: filters, deduplication, tokens, packing, shards."""
