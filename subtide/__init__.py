"""Subscription-business analytics on Spark: revenue, churn, conversion, usage and support."""

__version__ = "0.1.0"
