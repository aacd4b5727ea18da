"""ledgerline: sales data jobs on Apache Spark.

Cleaning, enrichment, sales reports, safe incremental loads, data-quality
audits, streaming upkeep and customer models, written as Spark DataFrame
plans. See the README for the package layout.
"""

__version__ = "0.1.0"
