"""Data Vault warehouse and star-schema mart for telecom feeds, built on Spark DataFrames.

Raw billing, payment, traffic, support-ticket and customer master feeds are typed,
reloaded one calendar year at a time, kept as history in hubs, links and change-detecting
satellites, and published as a yearly segment report with dimensions and a fact table.
Every step is a DataFrame transformation made of Spark's built-in expressions.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
