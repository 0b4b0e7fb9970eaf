"""cartlens: market-basket analytics on Spark.

Cleans raw till feeds and CSV exports into basket tables, profiles them, mines
frequent itemsets and association rules, recommends products for whole tables
of baskets, and groups products into segments by their co-purchase patterns.
Every job is a DataFrame plan; nothing large passes through the Spark driver.
"""

__version__ = "0.1.0"
