"""storeledger: a Spark-native retail analytics warehouse.

Loads the stores' staff, catalogue and point-of-sale exports, cleans and
deduplicates them into typed tables, and derives monthly employee, product,
department and business KPIs plus audits, reports, streaming upkeep and
approximate and learned scores on top.
"""

__version__ = "0.1.0"
