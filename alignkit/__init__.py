"""Two-source alignment analytics on Spark.

The library reconciles two reporting systems (a ministry of health, ``MOH``, and a
donor program, ``PEPFAR``) that report the same indicators for the same facilities
and fiscal years.  It cleans the raw reported values, puts both sources side by side,
weights every facility by its share of the donor volume, and derives concordance
summaries, dashboards, integrity checks, pivots and CSV exports.

Every operator is a plain function from DataFrames to a DataFrame, built with the
DataFrame API so that Catalyst prunes columns, pushes filters into the Parquet scans
and picks the join strategies.
"""

__version__ = "0.1.0"
