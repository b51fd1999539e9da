"""tarmac: flight on-time performance cleaning, normalization and delay analytics on Spark.

Raw monthly on-time reporting files land as rows (`ontime_rows`); tarmac cleans them into one
typed row per flight key, normalizes calendar and clock columns, and reports delay,
punctuality and cancellation metrics by route, carrier, time of day, weekday and season, in
batch or incrementally as new files land. Every step is a DataFrame transformation built
from Spark's own expressions.
"""
