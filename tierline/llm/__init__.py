"""Text preprocessing for LLM training: archives, filtering, deduplication, redaction, scoring and tokenization."""
