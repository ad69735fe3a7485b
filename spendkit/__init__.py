"""spendkit: payment analytics and validated CSV loading on Apache Spark.

Every job is a DataFrame plan over whole tables: per-user summaries, risk
profiles and gap-filled daily trends for all users in one pass, a validated,
deduplicating CSV loader in batch and streaming form, and reproducible
synthetic transaction tables generated as distributed jobs.
"""

from spendkit.schema import PAYMENTS_COLUMNS, REQUIRED_COLUMNS

__all__ = ["PAYMENTS_COLUMNS", "REQUIRED_COLUMNS"]
