"""Cleanse credit records and load them with an audit ledger, on Spark.

Subpackages:

- ``functions``: column expressions (code decoding, number parsing, dates).
- ``operators``: DataFrame-to-DataFrame transforms (cleanse, reports, ledger,
  storage listings, partner-feed CSV parsing, risk model).
- ``sources``: reading and writing files and catalog tables.
- ``plans``: whole jobs over a folder of input tables.
- ``streaming``: Structured Streaming versions of the cleanse and its monitors.
"""

__version__ = "0.1.0"
