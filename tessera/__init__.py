"""tessera: resale-market analytics as Spark jobs.

Profiling, cleaning, star-schema normalisation, market reports, streaming
ingestion of a sales feed, and price models, all written against the
DataFrame, SQL, Structured Streaming and MLlib APIs so that the same code runs
on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
