"""reelrank: movie-rating recommendation analytics on Spark.

The package turns raw rating logs, a movie catalog, harvested title pages and
an app's rating events into typed tables, catalog views, ALS models and
recommendation lists, using Spark DataFrames, MLlib and Structured Streaming.

Layout:
  sources/    declared schemas, table readers, versioned and CSV writers
  functions/  column expressions (parsing, validation, hashing, text)
  operators/  DataFrame -> DataFrame building blocks
  plans/      jobs of (spark, data_dir) that read the tables and run a plan
  streaming/  Structured Streaming jobs over the rating event feed
"""

__version__ = "0.1.0"
