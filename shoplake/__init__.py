"""shoplake: e-commerce data platform on Apache Spark.

Loads, checks, stages and models the raw tables of an online shop
(distribution centres, products, stock units, users, orders, order lines and
clickstream events) and answers customer, sales, inventory, logistics and web
questions with DataFrames, Spark SQL and Structured Streaming.
"""

__all__ = ["model", "jobs"]
