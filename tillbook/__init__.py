"""Commerce analytics on Spark: orders, traffic, fulfilment, payouts and daily KPIs."""

__version__ = "0.1.0"
