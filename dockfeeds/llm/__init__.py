"""Training-corpus jobs: deduplication, quality, extraction, token counts, packing, archives, shards."""
