"""starload: turn snapshots of operational tables into a star schema with Spark.

The package is organised by layer:

* ``functions``  -- column-level helpers (name normalisation, surrogate keys,
  JSON value kinds, exact money sums).
* ``operators``  -- reusable ``DataFrame -> DataFrame`` steps (cleaning,
  dimensions, merges, envelopes).
* ``sources``    -- I/O at the edges: the dated raw landing area, JSON
  envelopes, JDBC, HTTP and the table store the star is written to.
* ``plans``      -- the retail star builders, the daily load and the analyses
  answered from the source tables or from the star.
* ``streaming``  -- Structured Streaming jobs over landed files and order rows.
"""

__version__ = "0.1.0"
