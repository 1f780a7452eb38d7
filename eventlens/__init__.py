"""eventlens: PySpark analytics for shop event logs (clickstream, access logs,
marketing, ad clicks, logins, orders and payment receipts)."""

# Part of default job output paths, so a new version never resumes an older
# version's stream checkpoints.
__version__ = "0.1.0"
