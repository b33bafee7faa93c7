"""Road-freight listing analytics on Spark.

The package turns fetched freight-ad web pages into a dated history of
normalized ads and analyses that history: origin-destination demand
networks at city and state level, a hashed state star schema with graph
metrics (degrees, triangles, strongly connected components), incremental
ingestion with Structured Streaming, and a destination-state classifier
with Spark ML.

Layout:

* ``functions``  -- ``Column -> Column`` expressions (parsing, labels, hashes).
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks.
* ``sources``    -- declared table schemas, staging files, run snapshots,
  drawing exports.
* ``plans``      -- end-to-end jobs that read tables from a data folder.
* ``streaming``  -- incremental ingestion and running demand.
"""

__version__ = "0.1.0"
