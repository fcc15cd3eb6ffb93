"""Order and delivery analytics on Spark.

Reads a wide order-line export, builds a validated star schema of customers,
products, orders and shipping rows, and answers monthly KPI, delivery,
profitability, customer and geography questions as Spark DataFrames.
"""

__version__ = "0.1.0"
