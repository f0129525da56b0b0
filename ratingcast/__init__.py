"""ratingcast: post-sale rating analytics and forecasting on Spark.

The library turns raw customer-feedback rows (survey date, 1-10 score, sales
channel) into typed and cleaned tables, data-quality profiles, gap-free
daily / weekly / monthly series with channel-mix, calendar and moving-average
features, and per-series model selection and forecasts.  Every operator is a
function from DataFrame to DataFrame; optional ``keys`` (store, customer,
product line, zone, ...) make one job handle many series at once.
"""

__version__ = "0.1.0"
