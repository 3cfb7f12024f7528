"""Default parameters of the jobs when run over a tables root without arguments."""

# Process day of the single-day jobs; the impression log covers 2025-08-04 to 2025-08-31.
DAY = "2025-08-20"
# Training span of the multi-day jobs: 14 days.
FIRST_DAY = "2025-08-18"
LAST_DAY = "2025-08-31"
# History length, salt buckets, lookback (days), order-count window (days).
N = 1000
SALT_BUCKETS = 10
LOOKBACK_DAYS = 365
ORDER_WINDOW_DAYS = 30
# Windows (days) of the multi-window counts; day of the history view without repeats.
COUNT_WINDOWS = (7, 30, 90)
DEDUP_DAY = "2025-08-16"
# History length of the written runs used for erasure, comparison and checks.
SHORT_N = 20
# Customers holding at least this share of a source's rows are "hot".
HOT_SHARE = 0.01
# Error bound of the one-pass heavy-hitter search.
HOT_ERROR = 0.001
# Minimum rows for a source day to count as ready.
MIN_ROWS = 10
# Shuffling: seed, shards and batch size.
SEED = 42
SHARDS = 4
BATCH_SIZE = 256
# Days that clicks and carts must be past the start of a training day before it is released.
RELEASE_DELAY_DAYS = 3
# Days of rankings that are labelled from the logs, and how long after showing an action counts.
LABELLED_FROM, LABELLED_TO, LABEL_DAYS = "2025-08-11", "2025-08-24", 7
# Of the shown items that were not ordered, one in so many is kept; distance from earlier days that raises an alert.
KEEP_ONE_IN, DRIFT_LIMIT = 10, 0.1
