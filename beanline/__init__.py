"""beanline: analytics for a coffee processing facility on Apache Spark.

The package turns the facility's raw extracts (deliveries, quality checks, processing records,
bag weighings, gate scans, greenhouse sensors, dry-mill steps, stored green lots, merge lineage and
the office stock ledger) into boards, running totals, yields, weight-flow links, work lists,
lineage, stock balances and an activity feed.

Layout:

* ``sources``   - table schemas, readers and snapshot writers.
* ``functions`` - column expressions (local dates, text normalisation, parsing, rounding).
* ``operators`` - reusable DataFrame operators (top-1 per key, as-of lookups, skew-safe running
  scans, lineage closure, upserts and patches, rule checks).
* ``plans``     - the jobs: each takes ``(spark, base_dir, **parameters)`` and returns a DataFrame.
* ``streaming`` - Structured Streaming versions of the event jobs, each with a batch twin in ``plans``.
"""

__version__ = "0.1.0"
