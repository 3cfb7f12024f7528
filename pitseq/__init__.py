"""pitseq: point-in-time action sequences for training sequence recommenders, on Spark.

Turns interaction logs (impressions, clicks, add-to-carts, orders) into one
labelled example per shown item, carrying the customer's latest N earlier
actions as two zero-padded sequences, and offers the jobs around it:
backfills, features, batching, data-quality checks and customer erasure.
"""

__version__ = "0.1.0"
