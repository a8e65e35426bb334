"""Spark-native trip-record lakehouse.

Raw monthly files of four metered and for-hire trip feeds become bronze
tables (as delivered, schema held with rescue), clean silver tables
(validated, deduplicated, labelled, keyed) and gold tables (dimensions with
history, atomic facts, a daily summary and reports), all as DataFrame plans.
"""

__version__ = "0.1.0"
