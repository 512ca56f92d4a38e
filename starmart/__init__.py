"""starmart: a dimensional warehouse toolkit written as plain Spark DataFrame functions.

Subpackages:

* ``functions``  -- column expressions (keys, calendars, decimal arithmetic, tiers).
* ``sources``    -- typed schemas, CSV/JDBC loads, file listings and the table store.
* ``operators``  -- generic warehouse operators: history (SCD0/SCD2), joins, star
  queries, data-quality checks and profiling.
* ``streaming``  -- Structured Streaming loaders and incrementally maintained tables.
* ``plans``      -- the DVD-rental warehouse built from those operators: staging,
  dimensions, facts, reports and the nightly build.
"""

__version__ = "0.1.0"
