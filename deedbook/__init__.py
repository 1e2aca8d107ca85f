"""Cleaning, loading and reporting of property sales on Apache Spark.

Prices are in crore (1 crore = 100 lakh), sizes are in square feet and timestamps are UTC instants.
"""
