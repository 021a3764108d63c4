"""Clickstream jobs: typed events, sessions, the purchase funnel and audiences."""
