"""rollcall: roll-call vote analytics on Spark.

The library turns an archive of fetched search-listing and record pages into
agenda, resolution and vote tables, keeps those tables consistent, and runs
alliance analytics (which countries vote together) over them.  Every job is a
plain function from DataFrames (or a table root) to DataFrames, so Catalyst
plans the whole job and the work scales out with the data.

Sub-packages:

* ``sources``   - fixed schemas, table readers, the writable table store.
* ``functions`` - column expressions and small per-row helpers (HTML reading).
* ``operators`` - the jobs: extraction, discovery, loading, integrity, analytics.
* ``plans``     - named jobs over a folder of tables, with their plain SQL.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
