"""Column expressions: strict text parsers, catalogue text functions, vector codecs and scores."""
