"""shelfcast: retail demand, campaign, regional and inventory analytics on Spark.

The library is a set of DataFrame-in, DataFrame-out operators (``shelfcast.operators``),
table readers and writers (``shelfcast.sources``), reusable column expressions
(``shelfcast.functions``), end-to-end jobs over a folder of input tables
(``shelfcast.plans``) and Structured Streaming jobs (``shelfcast.streaming``).
"""

__version__ = "0.1.0"
