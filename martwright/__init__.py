"""Customer, order and clickstream marts for an online shop, built with Spark."""

__version__ = "0.1.0"
