"""starforge: a Spark-native car-sales warehouse toolkit.

Reusable DataFrame operators that turn wide, dirty sales extracts into a checked
dimensional warehouse: price quarantine, value repair, derived measures, dense
surrogate keys, snowflake lookups, integrity checks, an audit log, merges,
streaming ingestion and synthetic data, all planned by Spark.
"""

__version__ = "0.1.0"
