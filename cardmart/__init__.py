"""cardmart: a PySpark pipeline that turns raw card-payment feeds into an audited star schema.

Layers follow the medallion layout: raw feeds land in ``bronze`` as all-string
tables, are cleansed into typed ``silver`` tables, and are loaded into a
``gold`` star schema (Type 2 dimensions plus an insert-only fact), which a
data-quality audit and a set of reporting marts read.

Sub-packages:

* ``functions`` - column expressions for parsing, normalising and business rules.
* ``operators`` - reusable DataFrame -> DataFrame building blocks
  (survivor selection, dense keys, Type 2 history, point-in-time lookup,
  quality checks, graph components).
* ``sources``  - feed readers and the table sinks of each layer.
* ``plans``    - the jobs: silver builders, gold loads, audit, marts, analytics.
* ``streaming`` - Structured Streaming versions of the landing and fact jobs.
"""

DEFAULT_AS_OF = "2026-01-31"
