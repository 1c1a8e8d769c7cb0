"""Card-transaction risk analytics on Apache Spark: ingest, profile, train, score, alert and report."""

__version__ = "0.1.0"
