"""brandcast: Spark jobs for a retail sales drop and a podcast catalogue.

Two hourly jobs feed this library:

* sales workbooks dropped in a folder, decoded into sheet rows, checked against a
  typed contract, deduplicated and published as a sales table with reports;
* JSON responses of a podcast API (show search and episode pages), classified,
  flattened, merged into show and episode tables, and scanned for brand mentions.

Every job is a DataFrame-to-DataFrame function; only sinks and strict checks
run actions. See README.md for the module map.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
