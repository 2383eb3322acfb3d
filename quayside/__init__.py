"""Port-call and cargo analytics on Spark: from raw yearly deliveries to predicted port stays."""

__version__ = "0.1.0"
