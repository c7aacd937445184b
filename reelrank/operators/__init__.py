"""DataFrame operators: ingest, catalogue cleaning, factor models, blocked top-k scoring, search."""
