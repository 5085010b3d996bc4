"""Operators that prepare training data for language models: search, deduplication,
licence and language detection, packing, tokenisation, archives and chat formatting."""
