"""reelrank: a Spark-native collaborative-filtering movie recommender.

The package cleans a raw rating log and a movie catalogue, trains an ALS
factor model, publishes versioned user and movie vectors beside the movie
metadata in Parquet tables, and answers similar-movie, similar-user,
recommendation, rating-history and keyword-search queries on them.

Sub-packages:

* ``sources``   - declared schemas, raw table readers, snapshot table store
* ``functions`` - Column expressions (parsing, titles, tokens, vectors)
* ``operators`` - DataFrame operators (ingest, items, models, scoring, search)
* ``plans``     - whole jobs over a data folder, one function per query
* ``streaming`` - Structured Streaming ingest and request answering
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
