"""agora: Spark jobs over a social site's raw feeds.

The package turns the raw feeds of a social site (a friend graph, profile lines, a
business directory with reviews, a post stream, a sentiment lexicon and a rating log)
into analytics with the DataFrame API, Structured Streaming and ``pyspark.ml``:

* ``agora.sources``   -- parse and validate the raw tables; read and write text lines.
* ``agora.functions`` -- column expressions (ids, dates, hashing, text, sentiment).
* ``agora.operators`` -- batch operators: graph, profiles, reviews, text index, posts,
  recommendation.
* ``agora.streaming`` -- streaming jobs over posts and reviews, and the rating table.
* ``agora.plans``     -- whole jobs that take input and output paths on the command line.

Every operator takes and returns DataFrames; none collects rows to the driver or creates
a session.  Whole jobs in ``agora.plans`` create their own session.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
