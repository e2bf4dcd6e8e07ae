"""Column expressions: decoding, the reading parse, Java number text, tokens."""
