"""Retail demand forecasting and stock planning on Apache Spark.

A *pair* is a shop-item combination. A *block* is the month index in ``date_block_num``, starting at 0 (a January).
The package uses daily sales to forecast each pair's units for the next block and converts the forecasts into orders.
"""

__version__ = "0.1.0"
