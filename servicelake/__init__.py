"""servicelake: a Spark-native warehouse for city service requests.

The package lands JSON and CSV feeds, cleans and types request
records, keeps type-2 histories, maintains a star schema with a keyed
fact upsert, runs data-quality checks and answers analytical questions,
in batch or with Structured Streaming.

Layout:

* ``functions``  -- Column -> Column expressions (cleaning, casts, dates).
* ``operators``  -- DataFrame -> DataFrame building blocks (joins, latest
  version per key, numbering, merges, histories, checks, repeat rule).
* ``sources``    -- readers and sinks (tables, JSON records, CSV lines, landing
  batches, seed).
* ``plans``      -- the warehouse models, analyses and batch pipelines.
* ``streaming``  -- Structured Streaming jobs over landed batches.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
