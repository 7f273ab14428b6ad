"""refpay: referral attribution and reward accounting on Apache Spark.

Checkout orders, billing records and reward rules go in; out come first-touch
trial attribution, qualification with a rejection reason, points, tiered
credits, an append-only payout ledger and delivery batches, plus key checks,
build-run telemetry and reports. Every step is a function from DataFrames to a
DataFrame, so Catalyst plans the whole job and nothing passes through the
Spark driver.
"""

from refpay.sources.tables import Sources, load_sources

__all__ = ["Sources", "load_sources"]
