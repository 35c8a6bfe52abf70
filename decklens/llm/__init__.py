"""LLM training data preparation: document identification, deduplication, scoring, filtering and mixing."""
