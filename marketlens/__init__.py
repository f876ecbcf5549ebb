"""marketlens: marketplace analytics on Spark.

Loads, cleans and validates the raw marketplace tables (orders, items,
payments, reviews, customers, products, sellers, categories, geolocation),
then derives data-quality reports, business reports, a dashboard data mart
and sliced dashboard panels. Every operator is a function from DataFrames to
a DataFrame; money stays in exact decimals from load to report.
"""

__version__ = "0.1.0"
