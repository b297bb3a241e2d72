"""Payment-fraud analytics on Spark, from CSV ingestion to model training and evaluation."""

__version__ = "0.1.0"
