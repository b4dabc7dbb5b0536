"""travelfeat: daily purchase-propensity features for a travel site, built on Spark.

The library turns raw search-funnel aggregates, user profile snapshots, bookings
and three small dimension tables into one wide feature row per user and day,
plus the quality reports, trend tables and streaming roll-ups around them.
Every job is a Spark DataFrame plan; nothing runs row by row in Python.
"""

__version__ = "0.1.0"
