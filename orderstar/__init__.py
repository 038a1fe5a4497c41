"""orderstar: a Spark-native loader and analytics layer for dirty daily order exports.

Raw `;`-separated order exports are staged as all-text rows, cleaned with
built-in Spark expressions, loaded into a star schema (client and product
dimensions plus an order fact table partitioned by order month), logged per
run, and served through a flat analytics view with revenue, platform,
shipping and data-quality reports.
"""

__all__ = ["config", "schemas"]
