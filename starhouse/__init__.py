"""starhouse: warehouse-loading operators and a property-sales star schema on Spark.

The package is organised by role:

* ``functions``  - column expressions (text parsing, filling, day extraction).
* ``operators``  - DataFrame -> DataFrame building blocks (dedup, gapless keys,
  lookups, roll-ups, quality checks, profiles, quantiles, version history).
* ``sources``    - readers and writers (feed tables, stored API pages, dated
  JSON zones, CSV files, the warehouse catalog, a paginated REST data source).
* ``plans``      - the star-schema builders, reports and warehouse jobs.
* ``streaming``  - Structured Streaming jobs over landed pages and feeds.
"""

__version__ = "0.1.0"
