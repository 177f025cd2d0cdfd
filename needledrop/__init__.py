"""needledrop: turn an archive of saved album-review web pages into analytics tables on Spark.

Layers, each a set of DataFrame transformations:

* ``sources``   -- readers and writers for the archive tables, JSON manifests,
                   gzip snapshot records and the published warehouse set.
* ``functions`` -- column expressions (trimming, ids, dates, counts) and the
                   small HTML tree helper that runs inside Arrow-batched UDFs.
* ``operators`` -- page selection, extraction, validation, normalisation,
                   flat views, audits, crawl frontier and analytics.
* ``plans``     -- end-to-end jobs (warehouse build, incremental load, merge).
* ``streaming`` -- Structured Streaming versions of the ingest and counters.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
