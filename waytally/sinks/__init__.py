"""Output sinks: Parquet tables with idempotent batch writes, and the serving database."""
