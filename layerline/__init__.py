"""Layered batch and streaming pipelines on Spark: landing, silver and gold zones.

Landing data (CSV or Parquet files and message topics) is cleaned, mapped and
typed into silver tables by a declarative column mapping, maintained by full
refresh, append or keyed upsert, and modelled into gold dimensions and facts.
"""

__version__ = "0.1.0"
