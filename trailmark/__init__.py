"""trailmark: product analytics on Spark.

Two families of jobs share this package:

* a CRM warehouse: staged full-reload snapshots and an append-only product
  event log are cleaned, conformed into a star schema and scored for account
  activation, engagement and health, with business KPIs on top;
* an onboarding (KYC) funnel: exported funnel tables are profiled, joined and
  analysed for step reach, drop-off, friction root causes and weak segments.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst can push filters into the scans, prune
columns and fuse projections into whole-stage code generation.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
