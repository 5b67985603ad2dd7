"""quoteflow: a Spark engine for loading daily market-index quotes into a warehouse.

The library turns fetched quote pages, quote-service payloads and landed raw CSV
lines into typed daily quotes, replaces whole days of a warehouse table so that
reruns and backfills are safe, and audits the warehouse against the raw zone.

Sub-packages:

* ``functions`` -- column expressions (parsing, dates, text normalisation).
* ``operators`` -- DataFrame-to-DataFrame steps (cleaning, HTML tables, payloads,
  notifications, warehouse queries and audits).
* ``sources`` -- readers and writers of the raw zone, cleaned zone, warehouse
  files and JDBC tables.
* ``plans`` -- whole jobs composed from the operators, and the named queries.
* ``streaming`` -- Structured Streaming versions of the arrival-driven jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
