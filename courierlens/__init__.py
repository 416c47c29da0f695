"""courierlens: delivery-operations analytics on Spark.

Headline KPIs, trends, city and partner rankings, peak-hour load, root-cause
breakdowns of cancellations and delays, data validation, rule-based scores,
model fits, CSV ingest and incremental report refresh, all expressed as
DataFrame plans that Catalyst optimises and Spark executes at cluster scale.
"""

__version__ = "0.1.0"
