"""touchcredit: campaign attribution and return-on-spend analytics on Apache Spark.

The library turns a web event log and ad spend lines into sessions, conversions,
touchpoints, multi-touch attribution credit and per-channel ROI, as plain
``DataFrame -> DataFrame`` operators that Catalyst can optimise end to end.

Subpackages:

* ``sources``   -- readers for the canonical tables and the raw CSV exports, sinks.
* ``functions`` -- reusable Column expressions (label cleaning, slugs, exact ratios).
* ``operators`` -- the table-level operators (sessions, models, ROI, reports).
* ``plans``     -- end-to-end jobs that wire operators to named tables.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["schemas"]
