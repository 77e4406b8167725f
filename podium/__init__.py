"""podium: Spark jobs for ingesting, profiling and analysing multi-sport Games results.

Subpackages:

- ``podium.sources``: landed CSV / ZIP files, Parquet tables and the catalog.
- ``podium.functions``: column expressions (missing values, ratios, labels).
- ``podium.operators``: reusable DataFrame operators (lookup join, profiling,
  exact distributed quantiles, top-k).
- ``podium.plans``: the analyses and the ready-to-run jobs.
- ``podium.streaming``: incremental ingestion of files as they land.
"""

__version__ = "0.1.0"
