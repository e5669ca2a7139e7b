"""starledger: retail-banking extracts to an audited star schema and marts, on Spark.

The package is organised by layer of work:

- ``functions``: column rules (cleansing, calendar, exact money) that stay
  inside Spark's generated code.
- ``operators``: reusable DataFrame operators (audits, null profiles, lineage
  stamps, skew-aware lookup joins, keyed merges, sequence keys).
- ``sources``: readers for raw extracts and writers for the silver, gold,
  mart, audit and archive stores.
- ``plans``: the banking model built from those parts: silver loads, gold
  dimensions, the wide fact, the nine marts, data-quality reports, jobs
  and the fraud and segmentation models.
- ``streaming``: Structured Streaming versions of the ingest and the
  continuously maintained marts.
"""

__version__ = "0.1.0"
