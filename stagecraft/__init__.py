"""stagecraft: ingest and audit raw file feeds with Spark.

The library loads pattern-matched CSV files from file areas ("stages") into
append-only raw tables, once per file content, with lineage columns and
bad-record accounting; exposes new rows as change streams that gate dependent
loads; and reports on coverage, load history and month-by-month
reconciliation. Bike-share trips (two cities) and daily weather observations
are the presets in :mod:`stagecraft.feeds`.

Subpackages:

* ``sources``   – stage listings, physical-line readers, archives, table inputs
* ``functions`` – column expressions (CSV field splitting, null tokens, months)
* ``operators`` – DataFrame operators (record assembly, validation, ledger)
* ``plans``     – report queries and load / refresh jobs
* ``streaming`` – change feeds and the landing-stage stream loader
"""

__all__ = ["feeds", "schemas"]
