"""revue: ingest, reshape and analyse product reviews with Spark.

The package turns a sharded stream of JSON review records and CSV backfill
files into one relational review table (one row per review) and one wide
store (one item per product, one cell per review), and runs reports,
quality checks and models over them.  Everything is expressed with the
DataFrame API so that Catalyst plans it and the same code serves batch and
Structured Streaming.
"""

__version__ = "0.1.0"
