"""Text preprocessing for LLM training: filtering, deduplication, mixing, tokenisation and packing."""
