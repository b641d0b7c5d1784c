"""Operators for preparing language-model training text: fingerprints, language, duplicates, quality,
personal data, mixing, tokens, web archives and vector search. Each module holds one operator."""
