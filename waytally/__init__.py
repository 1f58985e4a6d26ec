"""Vehicle traffic analytics on Spark: a live traffic monitor, its backfills, reports and models."""

__version__ = "0.1.0"
