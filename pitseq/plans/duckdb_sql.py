"""DuckDB SQL that states what the jobs of ``on_tables`` return, for testing.

Each constant is a query over the source tables registered as views under
their names, with the default parameters of ``pitseq.plans.defaults``
written in. The tests run it next to the Spark job and compare results.
"""

from __future__ import annotations

from pitseq.plans import defaults as P


def _day(col: str) -> str:
    """DuckDB form of the day rule: one optional 'dt=' prefix, then exactly YYYY-MM-DD."""
    return (
        f"CASE WHEN regexp_full_match({col}, '(dt=)?[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime(regexp_replace({col}, '^dt=', ''), '%Y-%m-%d')::DATE END"
    )


ACTIONS_CTE = f"""
actions AS (
  SELECT customer_id, item_id, 1 AS action_type, click_time AS action_time, {_day('dt')} AS day
  FROM item_clicks
  UNION ALL
  SELECT customer_id, config_id, 2, occurred_at, {_day('dt')} FROM add_to_carts
  UNION ALL
  SELECT customer_id, config_id, 3, timezone('UTC', order_date::TIMESTAMP), order_date FROM previous_orders
)"""

CANDIDATES_CTE = f"""
shown AS (
  SELECT {_day('dt')} AS day, ranking_id, customer_id,
         generate_subscripts(impressions, 1) - 1 AS position, unnest(impressions) AS e
  FROM impressions
),
candidates AS (
  SELECT day, ranking_id, customer_id, CAST(position AS INTEGER) AS position,
         e.item_id AS item_id, e.is_order AS is_order
  FROM shown
)"""

_ORDER = "action_time DESC NULLS LAST, item_id DESC NULLS LAST, action_type DESC, day DESC NULLS LAST"


def _history_cte(day: str, n: int, lookback: int | None = None) -> str:
    lower = f" AND day >= DATE '{day}' - INTERVAL {lookback} DAY" if lookback else ""
    return f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_ORDER}) AS rank
  FROM actions WHERE customer_id IS NOT NULL AND day < DATE '{day}'{lower}
),
history AS (
  SELECT customer_id,
         list_resize(list(item_id ORDER BY rank), {n}, 0) AS actions,
         list_resize(list(action_type ORDER BY rank), {n}, 0) AS action_types
  FROM ranked WHERE rank <= {n} GROUP BY customer_id
)"""


def _training(day: str, n: int, lookback: int | None = None, keyed: bool = False) -> str:
    extra = ", c.ranking_id, c.position" if keyed else ""
    return f"""
WITH {ACTIONS_CTE}, {CANDIDATES_CTE}, {_history_cte(day, n, lookback)}
SELECT c.customer_id, c.item_id, c.is_order,
       coalesce(h.actions, list_resize([]::BIGINT[], {n}, 0)) AS actions,
       coalesce(h.action_types, list_resize([]::INTEGER[], {n}, 0)) AS action_types{extra}
FROM candidates c LEFT JOIN history h ON c.customer_id = h.customer_id
WHERE c.day = DATE '{day}'
"""


UNIFIED_ACTION_LOG_SQL = f"WITH {ACTIONS_CTE} SELECT * FROM actions"

EXPLODE_IMPRESSIONS_SQL = f"""
WITH {CANDIDATES_CTE}
SELECT day, ranking_id, customer_id, position, item_id, is_order FROM candidates
"""

IMPRESSIONS_FOR_DATE_SQL = f"""
WITH {CANDIDATES_CTE}
SELECT customer_id, item_id, is_order FROM candidates WHERE day = DATE '{P.DAY}'
"""

RANKED_RECENT_ACTIONS_SQL = f"""
WITH {ACTIONS_CTE}, {_history_cte(P.DAY, P.N)}
SELECT customer_id, item_id, action_type, action_time, day, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= {P.N}
"""

CUSTOMER_HISTORY_SQL = f"WITH {ACTIONS_CTE}, {_history_cte(P.DAY, P.N)} SELECT * FROM history"

CUSTOMER_HISTORY_LOOKBACK_SQL = (
    f"WITH {ACTIONS_CTE}, {_history_cte(P.DAY, P.N, P.LOOKBACK_DAYS)} SELECT * FROM history"
)

TRAINING_SET_SQL = _training(P.DAY, P.N)

TRAINING_SET_KEYED_SQL = _training(P.DAY, P.N, keyed=True)

TRAINING_SET_LOOKBACK_SQL = _training(P.DAY, P.N, lookback=P.LOOKBACK_DAYS)


def _backfill(first: str, last: str, n: int, lookback: int | None = None, body: str | None = None) -> str:
    lower = f" AND a.day >= p.dt - INTERVAL {lookback} DAY" if lookback else ""
    return f"""
WITH {ACTIONS_CTE}, {CANDIDATES_CTE},
pairs AS (
  SELECT DISTINCT c.customer_id, c.day AS dt FROM candidates c
  WHERE c.day BETWEEN DATE '{first}' AND DATE '{last}' AND c.customer_id IS NOT NULL
),
ranked AS (
  SELECT p.customer_id, p.dt, a.item_id, a.action_type,
         row_number() OVER (PARTITION BY p.customer_id, p.dt
                            ORDER BY a.action_time DESC NULLS LAST, a.item_id DESC NULLS LAST,
                                     a.action_type DESC) AS rank
  FROM pairs p JOIN actions a ON a.customer_id = p.customer_id AND a.day < p.dt{lower}
),
history AS (
  SELECT customer_id, dt,
         list_resize(list(item_id ORDER BY rank), {n}, 0) AS actions,
         list_resize(list(action_type ORDER BY rank), {n}, 0) AS action_types
  FROM ranked WHERE rank <= {n} GROUP BY customer_id, dt
),
examples AS (
  SELECT c.customer_id, c.item_id, c.is_order,
         coalesce(h.actions, list_resize([]::BIGINT[], {n}, 0)) AS actions,
         coalesce(h.action_types, list_resize([]::INTEGER[], {n}, 0)) AS action_types,
         c.ranking_id, c.position, c.day AS dt
  FROM candidates c LEFT JOIN history h ON c.customer_id = h.customer_id AND c.day = h.dt
  WHERE c.day BETWEEN DATE '{first}' AND DATE '{last}'
)
{body or 'SELECT customer_id, item_id, is_order, actions, action_types, dt FROM examples'}
"""


TRAINING_SET_BACKFILL_SQL = _backfill(P.FIRST_DAY, P.LAST_DAY, P.N)

TRAINING_SET_BACKFILL_LOOKBACK_SQL = _backfill(P.FIRST_DAY, P.LAST_DAY, P.N, P.LOOKBACK_DAYS)

TIME_SINCE_LAST_CLICK_SQL = f"""
WITH {ACTIONS_CTE}
SELECT customer_id,
       CAST(epoch_us(timezone('UTC', DATE '{P.DAY}'::TIMESTAMP))
            - epoch_us(max(CASE WHEN action_type = 1 THEN action_time END)) AS BIGINT) AS since_click_us
FROM actions WHERE customer_id IS NOT NULL AND day < DATE '{P.DAY}'
GROUP BY customer_id
"""

ORDER_COUNT_AS_OF_SQL = f"""
SELECT customer_id, count(*) AS order_count FROM previous_orders
WHERE customer_id IS NOT NULL
  AND order_date >= DATE '{P.DAY}' - INTERVAL {P.ORDER_WINDOW_DAYS} DAY AND order_date < DATE '{P.DAY}'
GROUP BY customer_id
"""

ROLLING_ORDER_COUNT_SQL = f"""
SELECT o.customer_id, o.config_id, o.order_date,
       (SELECT count(*) FROM previous_orders p
        WHERE p.customer_id = o.customer_id
          AND p.order_date BETWEEN o.order_date - INTERVAL {P.ORDER_WINDOW_DAYS} DAY AND o.order_date) AS order_count
FROM previous_orders o
WHERE o.customer_id IS NOT NULL AND o.order_date IS NOT NULL
"""

ACTION_GAPS_SQL = f"""
WITH {ACTIONS_CTE},
timed AS (
  SELECT customer_id, item_id, action_type, action_time,
         CAST(epoch_us(action_time) - epoch_us(lag(action_time) OVER (
           PARTITION BY customer_id ORDER BY action_time, item_id NULLS FIRST, action_type)) AS BIGINT) AS gap_us
  FROM actions WHERE customer_id IS NOT NULL AND action_time IS NOT NULL
)
SELECT * FROM timed
UNION ALL
SELECT customer_id, item_id, action_type, action_time, NULL::BIGINT
FROM actions WHERE customer_id IS NOT NULL AND action_time IS NULL
"""

_FEATURES = f"""
SELECT e.customer_id, e.item_id, e.is_order, e.actions, e.action_types,
       CASE WHEN e.customer_id IS NOT NULL THEN
         CAST(epoch_us(timezone('UTC', e.dt::TIMESTAMP)) - epoch_us((
           SELECT max(a.action_time) FROM actions a
           WHERE a.customer_id = e.customer_id AND a.action_type = 1 AND a.day < e.dt)) AS BIGINT) END
         AS since_click_us,
       coalesce((SELECT count(*) FROM previous_orders o
                 WHERE o.customer_id = e.customer_id
                   AND o.order_date >= e.dt - INTERVAL {P.ORDER_WINDOW_DAYS} DAY AND o.order_date < e.dt), 0)
         AS order_count,
       e.dt
FROM examples e
"""

TRAINING_SET_BACKFILL_WITH_FEATURES_SQL = _backfill(P.FIRST_DAY, P.LAST_DAY, P.N, body=_FEATURES)

TRAINING_SET_WITH_FEATURES_SQL = _backfill(
    P.DAY,
    P.DAY,
    P.N,
    body=f"SELECT * EXCLUDE (dt) FROM ({_FEATURES})",
)


def _over_backfill(n: int, body: str) -> str:
    return _backfill(P.FIRST_DAY, P.LAST_DAY, n, body=body)


_LENGTH = "len(list_filter(action_types, lambda t: t <> 0))"

HISTORY_LENGTH_DISTRIBUTION_SQL = _over_backfill(
    P.N,
    f"SELECT dt, CAST({_LENGTH} AS INTEGER) AS history_length, count(*) AS examples FROM examples GROUP BY ALL",
)

HISTORY_TYPE_MIX_SQL = _over_backfill(
    P.N,
    """SELECT dt, t.action_type,
       CAST(sum(len(list_filter(action_types, lambda x: x = t.action_type))) AS BIGINT) AS entries
FROM examples, (VALUES (1), (2), (3)) AS t(action_type) GROUP BY ALL""",
)

QUALITY_PROFILE_SQL = _over_backfill(
    P.N,
    f"""SELECT dt, count(*) AS rows, count(*) FILTER (WHERE is_order) AS orders,
       count(*) FILTER (WHERE is_order IS NULL) AS null_labels,
       CASE WHEN count(is_order) > 0 THEN (count(*) FILTER (WHERE is_order)) / count(is_order) END AS label_rate,
       avg(CASE WHEN {_LENGTH} = 0 THEN 1.0 ELSE 0.0 END) AS cold_start_rate,
       CAST(min({_LENGTH}) AS INTEGER) AS min_history, avg({_LENGTH}) AS mean_history,
       CAST(max({_LENGTH}) AS INTEGER) AS max_history
FROM examples GROUP BY dt""",
)

HISTORY_TRUNCATION_REPORT_SQL = f"""
WITH {ACTIONS_CTE},
per AS (SELECT customer_id, count(*) AS c FROM actions
        WHERE customer_id IS NOT NULL AND day < DATE '{P.DAY}' GROUP BY customer_id)
SELECT DATE '{P.DAY}' AS as_of, count(*) AS customers, count(*) FILTER (WHERE c > {P.N}) AS truncated,
       max(c) AS max_actions
FROM per
"""


def _per_source(template: str, tables=("item_clicks", "add_to_carts", "previous_orders", "impressions")) -> str:
    return "\nUNION ALL\n".join(template.format(t=t) for t in tables)


HOT_CUSTOMERS_SQL = _per_source(
    f"""SELECT '{{t}}' AS source, customer_id, count(*) AS rows,
       count(*) / (SELECT count(*) FROM {{t}}) AS share
FROM {{t}} WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING count(*) >= {P.HOT_SHARE} * (SELECT count(*) FROM {{t}})"""
)

CONTRACT_VIOLATIONS_SQL = f"""
SELECT 'item_clicks' AS table_name, 'dt' AS column_name, 'null' AS rule, count(*) FILTER (WHERE dt IS NULL) AS rows FROM item_clicks
UNION ALL SELECT 'item_clicks', 'customer_id', 'null', count(*) FILTER (WHERE customer_id IS NULL) FROM item_clicks
UNION ALL SELECT 'item_clicks', 'item_id', 'null', count(*) FILTER (WHERE item_id IS NULL) FROM item_clicks
UNION ALL SELECT 'item_clicks', 'dt', 'bad_day', count(*) FILTER (WHERE dt IS NOT NULL AND {_day('dt')} IS NULL) FROM item_clicks
UNION ALL SELECT 'add_to_carts', 'dt', 'null', count(*) FILTER (WHERE dt IS NULL) FROM add_to_carts
UNION ALL SELECT 'add_to_carts', 'customer_id', 'null', count(*) FILTER (WHERE customer_id IS NULL) FROM add_to_carts
UNION ALL SELECT 'add_to_carts', 'config_id', 'null', count(*) FILTER (WHERE config_id IS NULL) FROM add_to_carts
UNION ALL SELECT 'add_to_carts', 'dt', 'bad_day', count(*) FILTER (WHERE dt IS NOT NULL AND {_day('dt')} IS NULL) FROM add_to_carts
UNION ALL SELECT 'previous_orders', 'customer_id', 'null', count(*) FILTER (WHERE customer_id IS NULL) FROM previous_orders
UNION ALL SELECT 'previous_orders', 'config_id', 'null', count(*) FILTER (WHERE config_id IS NULL) FROM previous_orders
UNION ALL SELECT 'impressions', 'dt', 'null', count(*) FILTER (WHERE dt IS NULL) FROM impressions
UNION ALL SELECT 'impressions', 'customer_id', 'null', count(*) FILTER (WHERE customer_id IS NULL) FROM impressions
UNION ALL SELECT 'impressions', 'impressions.item_id', 'null',
  CAST(coalesce(sum(len(list_filter(impressions, lambda e: e IS NULL OR e.item_id IS NULL))), 0) AS BIGINT) FROM impressions
UNION ALL SELECT 'impressions', 'dt', 'bad_day', count(*) FILTER (WHERE dt IS NOT NULL AND {_day('dt')} IS NULL) FROM impressions
"""

_SOURCE_DAYS = f"""
src AS (
  SELECT 'item_clicks' AS source, {_day('dt')} AS day, click_time AS t FROM item_clicks
  UNION ALL SELECT 'add_to_carts', {_day('dt')}, occurred_at FROM add_to_carts
  UNION ALL SELECT 'previous_orders', order_date, NULL::TIMESTAMPTZ FROM previous_orders
  UNION ALL SELECT 'impressions', {_day('dt')}, NULL::TIMESTAMPTZ FROM impressions
)"""

PARTITION_READINESS_SQL = f"""
WITH {_SOURCE_DAYS},
cal AS (
  SELECT s.source, CAST(d.day AS DATE) AS day
  FROM (VALUES ('item_clicks'), ('add_to_carts'), ('previous_orders'), ('impressions')) s(source),
       range(DATE '{P.FIRST_DAY}', DATE '{P.LAST_DAY}' + INTERVAL 1 DAY, INTERVAL 1 DAY) d(day)
),
agg AS (SELECT source, day, count(*) AS rows, max(t) AS latest_event FROM src GROUP BY ALL)
SELECT c.source, c.day, coalesce(a.rows, 0) AS rows, a.latest_event, coalesce(a.rows, 0) >= {P.MIN_ROWS} AS ready
FROM cal c LEFT JOIN agg a USING (source, day)
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH {_SOURCE_DAYS}
SELECT source, day, count(*) AS rows,
       count(*) FILTER (WHERE CAST(timezone('UTC', t) AS DATE) < day) AS late_rows,
       count(*) FILTER (WHERE CAST(timezone('UTC', t) AS DATE) > day) AS early_rows,
       count(*) FILTER (WHERE t IS NULL) AS null_time_rows
FROM src WHERE source IN ('item_clicks', 'add_to_carts') AND day IS NOT NULL GROUP BY ALL
"""

QUARANTINE_INVALID_ROWS_SQL = f"""
SELECT 'item_clicks' AS source,
       count(*) FILTER (WHERE NOT bad) AS valid_rows, count(*) FILTER (WHERE bad) AS quarantined_rows
FROM (SELECT customer_id IS NULL OR {_day('dt')} IS NULL OR item_id IS NULL AS bad FROM item_clicks)
UNION ALL SELECT 'add_to_carts', count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad)
FROM (SELECT customer_id IS NULL OR {_day('dt')} IS NULL OR config_id IS NULL AS bad FROM add_to_carts)
UNION ALL SELECT 'previous_orders', count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad)
FROM (SELECT customer_id IS NULL OR order_date IS NULL OR config_id IS NULL AS bad FROM previous_orders)
UNION ALL SELECT 'impressions', count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad)
FROM (SELECT customer_id IS NULL OR {_day('dt')} IS NULL AS bad FROM impressions)
"""

DUPLICATE_ROWS_REPORT_SQL = _per_source(
    """SELECT '{t}' AS source, (SELECT count(*) FROM {t}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"""
)

ERASURE_SCOPE_SQL = """
SELECT r.request_id, r.customer_id,
  (SELECT count(*) FROM item_clicks x WHERE x.customer_id = r.customer_id) AS click_rows,
  (SELECT count(*) FROM add_to_carts x WHERE x.customer_id = r.customer_id) AS cart_rows,
  (SELECT count(*) FROM previous_orders x WHERE x.customer_id = r.customer_id) AS order_rows,
  (SELECT count(*) FROM impressions x WHERE x.customer_id = r.customer_id) AS impression_rows
FROM erasure_requests r
"""

ERASE_CUSTOMERS_SQL = _backfill(
    P.FIRST_DAY,
    P.LAST_DAY,
    P.SHORT_N,
    body="""SELECT dt,
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM erasure_requests)) AS removed,
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM erasure_requests)) AS kept
FROM examples GROUP BY dt
HAVING count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM erasure_requests)) > 0""",
)

ERASE_CUSTOMERS_FROM_SOURCES_SQL = _per_source(
    """SELECT '{t}' AS source,
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM erasure_requests)) AS removed,
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM erasure_requests)) AS kept
FROM {t}"""
)

ERASURE_AUDIT_SQL = """
SELECT request_id, customer_id, 0::BIGINT AS remaining_source_rows, 0::BIGINT AS remaining_output_rows
FROM erasure_requests
"""

SCAN_TRAINING_DAYS_SQL = _backfill(
    P.FIRST_DAY,
    P.LAST_DAY,
    P.N,
    body="""SELECT customer_id, item_id, is_order, actions, action_types, dt FROM examples
WHERE dt BETWEEN DATE '2025-08-20' AND DATE '2025-08-26'""",
)

OUTPUT_INVARIANT_CHECK_SQL = _backfill(
    P.FIRST_DAY,
    P.LAST_DAY,
    P.SHORT_N,
    body="""SELECT dt, count(*) AS rows, 0::BIGINT AS bad_length, 0::BIGINT AS bad_padding,
       0::BIGINT AS bad_pairing, 0::BIGINT AS bad_type FROM examples GROUP BY dt""",
)

HISTORY_SNAPSHOT_SQL = f"""
WITH {ACTIONS_CTE},
days AS (SELECT CAST(d AS DATE) AS dt
         FROM range(DATE '{P.FIRST_DAY}', DATE '{P.LAST_DAY}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
ranked AS (
  SELECT d.dt, a.customer_id, a.item_id, a.action_type,
         row_number() OVER (PARTITION BY a.customer_id, d.dt ORDER BY {_ORDER.replace('action_time', 'a.action_time').replace('item_id', 'a.item_id').replace('action_type', 'a.action_type')}) AS rank
  FROM actions a JOIN days d ON a.day < d.dt
  WHERE a.customer_id IS NOT NULL
)
SELECT customer_id,
       list_resize(list(item_id ORDER BY rank), {P.N}, 0) AS actions,
       list_resize(list(action_type ORDER BY rank), {P.N}, 0) AS action_types, dt
FROM ranked WHERE rank <= {P.N} GROUP BY customer_id, dt
"""

STREAM_CUSTOMER_HISTORY_SQL = (
    f"WITH {ACTIONS_CTE}, {_history_cte('2025-09-02', P.N)} SELECT * FROM history"
)

STREAM_TRAINING_EXAMPLES_SQL = _backfill("1900-01-01", "2999-12-31", P.N)

STREAM_PARTITION_READINESS_SQL = f"""
WITH {_SOURCE_DAYS}
SELECT source, day, count(*) AS rows, max(t) AS latest_event FROM src WHERE day IS NOT NULL GROUP BY ALL
"""


SCAN_PREVIOUS_ORDERS_SQL = "SELECT order_date, customer_id, config_id FROM previous_orders"

NORMALIZE_CLICKS_SQL = f"WITH {ACTIONS_CTE} SELECT * FROM actions WHERE action_type = 1"

NORMALIZE_ADD_TO_CARTS_SQL = f"WITH {ACTIONS_CTE} SELECT * FROM actions WHERE action_type = 2"

NORMALIZE_ORDERS_SQL = f"WITH {ACTIONS_CTE} SELECT * FROM actions WHERE action_type = 3"

POINT_IN_TIME_FILTER_SQL = f"""
WITH {ACTIONS_CTE}
SELECT * FROM actions WHERE customer_id IS NOT NULL AND day < DATE '{P.DAY}'
"""

LOOKBACK_FILTER_SQL = f"""
WITH {ACTIONS_CTE}
SELECT * FROM actions WHERE customer_id IS NOT NULL AND day < DATE '{P.DAY}'
  AND day >= DATE '{P.DAY}' - INTERVAL {P.LOOKBACK_DAYS} DAY
"""

FILTER_IMPRESSION_DAY_SQL = f"SELECT * FROM impressions WHERE {_day('dt')} = DATE '{P.DAY}'"

IMPRESSIONS_PROFILE_SQL = f"""
SELECT day, count(*) AS rankings,
       count(*) FILTER (WHERE impressions IS NULL) AS null_lists,
       count(*) FILTER (WHERE len(impressions) = 0) AS empty_lists,
       CAST(coalesce(sum(len(impressions)), 0) AS BIGINT) AS shown_items,
       CAST(coalesce(sum(len(list_filter(impressions, lambda e: e IS NULL OR e.item_id IS NULL))), 0) AS BIGINT)
         AS null_elements,
       CAST(coalesce(sum(len(list_filter(impressions, lambda e: coalesce(e.is_order, false)))), 0) AS BIGINT)
         AS ordered_items,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_customers,
       count(DISTINCT customer_id) AS customers
FROM (SELECT {_day('dt')} AS day, customer_id, impressions FROM impressions)
WHERE day IS NOT NULL GROUP BY day
"""


def _window_count(code: int, days: int, same: str) -> str:
    """Actions of one type in the days before an example's dt that share its customer or item."""
    return (
        f"coalesce((SELECT count(*) FROM actions a WHERE {same} AND a.action_type = {code} "
        f"AND a.day < e.dt AND a.day >= e.dt - INTERVAL {days} DAY), 0)"
    )


_COUNTED = {"clicks": 1, "carts": 2, "orders": 3}
_OWN, _ITEM = "a.customer_id = e.customer_id", "a.item_id = e.item_id"
_EXAMPLE = "e.customer_id, e.item_id, e.is_order, e.actions, e.action_types"

TRAINING_SET_MULTI_WINDOW_FEATURES_SQL = _over_backfill(
    P.N,
    f"SELECT {_EXAMPLE}, "
    + ", ".join(f"{_window_count(c, w, _OWN)} AS {name}_{w}" for w in P.COUNT_WINDOWS for name, c in _COUNTED.items())
    + ", e.dt FROM examples e",
)

TRAINING_SET_ITEM_FEATURES_SQL = _over_backfill(
    P.N,
    f"SELECT {_EXAMPLE}, "
    + ", ".join(
        f"{_window_count(c, P.ORDER_WINDOW_DAYS, same)} AS {who}_{name}"
        for who, same in (("own", f"{_OWN} AND {_ITEM}"), ("all", _ITEM))
        for name, c in _COUNTED.items()
    )
    + ", e.dt FROM examples e",
)

TRAINING_DAY_LINEAGE_SQL = f"""
WITH {ACTIONS_CTE}, {CANDIDATES_CTE},
pairs AS (
  SELECT DISTINCT customer_id, day AS dt FROM candidates
  WHERE day BETWEEN DATE '{P.FIRST_DAY}' AND DATE '{P.LAST_DAY}' AND customer_id IS NOT NULL
),
ranked AS (
  SELECT p.dt, a.*, row_number() OVER (PARTITION BY p.customer_id, p.dt ORDER BY {_ORDER}) AS rank
  FROM pairs p JOIN actions a ON a.customer_id = p.customer_id AND a.day < p.dt
)
SELECT dt, ['item_clicks', 'add_to_carts', 'previous_orders'][action_type] AS source, day AS source_day,
       count(DISTINCT customer_id) AS customers, count(*) AS actions
FROM ranked WHERE rank <= {P.N} GROUP BY ALL
"""

HISTORY_DEDUP_VIEW_SQL = f"""
WITH {ACTIONS_CTE},
earlier AS (SELECT * FROM actions WHERE customer_id IS NOT NULL AND day < DATE '{P.DEDUP_DAY}'),
plain AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_ORDER}) AS rank FROM earlier),
repeats AS (
  SELECT customer_id, count(*) AS kept, count(DISTINCT (item_id, action_type, action_time)) AS different
  FROM plain WHERE rank <= {P.N} GROUP BY customer_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_ORDER.rsplit(',', 1)[0]}) AS rank
  FROM (SELECT DISTINCT customer_id, item_id, action_type, action_time FROM earlier)
)
SELECT customer_id,
       list_resize(list(item_id ORDER BY rank), {P.N}, 0) AS actions,
       list_resize(list(action_type ORDER BY rank), {P.N}, 0) AS action_types,
       CAST(any_value(kept) AS INTEGER) AS history_length, CAST(any_value(kept - different) AS INTEGER) AS repeated_actions
FROM ranked JOIN repeats USING (customer_id) WHERE rank <= {P.N} GROUP BY customer_id
"""

TRAINING_SET_AT_SHOWN_TIME_SQL = f"""
WITH {ACTIONS_CTE},
rankings AS (
  SELECT row_number() OVER () AS id, *, CAST(timezone('UTC', shown_at) AS DATE) AS dt FROM timed_impressions
  WHERE CAST(timezone('UTC', shown_at) AS DATE) BETWEEN DATE '{P.FIRST_DAY}' AND DATE '{P.LAST_DAY}'
),
ranked AS (
  SELECT r.id, a.item_id, a.action_type,
         row_number() OVER (PARTITION BY r.id ORDER BY a.action_time DESC, a.item_id DESC NULLS LAST, a.action_type DESC) AS rank
  FROM rankings r JOIN actions a ON a.customer_id = r.customer_id
   AND CASE WHEN a.action_type = 3 THEN a.day < r.dt ELSE a.action_time < r.shown_at END
),
history AS (
  SELECT id, list_resize(list(item_id ORDER BY rank), {P.N}, 0) AS actions,
         list_resize(list(action_type ORDER BY rank), {P.N}, 0) AS action_types
  FROM ranked WHERE rank <= {P.N} GROUP BY id
)
SELECT shown_at, customer_id, e.item_id, e.is_order,
       coalesce(actions, list_resize([]::BIGINT[], {P.N}, 0)) AS actions,
       coalesce(action_types, list_resize([]::INTEGER[], {P.N}, 0)) AS action_types
FROM (SELECT id, shown_at, customer_id, unnest(impressions) AS e FROM rankings) LEFT JOIN history USING (id)
"""

SHOWN_TIME_FEATURES_SQL = f"""
SELECT r.shown_at, r.customer_id,
       CAST(epoch_us(r.shown_at) - (SELECT max(epoch_us(c.click_time)) FROM item_clicks c
                                    WHERE c.customer_id = r.customer_id AND c.click_time < r.shown_at) AS BIGINT) AS since_click_us,
       (SELECT count(*) FROM previous_orders o WHERE o.customer_id = r.customer_id
         AND o.order_date < r.dt AND o.order_date >= r.dt - INTERVAL {P.ORDER_WINDOW_DAYS} DAY) AS order_count
FROM (SELECT *, CAST(timezone('UTC', shown_at) AS DATE) AS dt FROM timed_impressions) r
WHERE r.dt BETWEEN DATE '{P.FIRST_DAY}' AND DATE '{P.LAST_DAY}'
"""

COMPACT_TRAINING_DAYS_SQL = f"""
WITH {ACTIONS_CTE}, {CANDIDATES_CTE},
shown_on AS (
  SELECT customer_id, day AS dt, count(*) AS examples FROM candidates
  WHERE day BETWEEN DATE '{P.FIRST_DAY}' AND DATE '{P.LAST_DAY}' AND customer_id IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT s.*, a.item_id, a.action_type, row_number() OVER (PARTITION BY s.customer_id, s.dt ORDER BY {_ORDER}) AS rank
  FROM shown_on s JOIN actions a ON a.customer_id = s.customer_id AND a.day < s.dt
)
SELECT dt, customer_id, list(item_id ORDER BY rank) AS actions, list(action_type ORDER BY rank) AS action_types,
       any_value(examples) AS examples
FROM ranked WHERE rank <= {P.N} GROUP BY dt, customer_id
"""

DAILY_RUNS_WITH_ERASURE_SQL = f"""
SELECT * FROM ({TRAINING_SET_BACKFILL_SQL})
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM erasure_requests)
"""

STREAM_TRAINING_DAYS_BY_PROGRESS_SQL = f"""
SELECT * FROM ({_backfill("1900-01-01", "2999-12-31", P.N)})
WHERE dt <= (SELECT CAST(timezone('UTC', max(click_time)) AS DATE) FROM item_clicks) - {P.RELEASE_DELAY_DAYS}
  AND dt <= (SELECT CAST(timezone('UTC', max(occurred_at)) AS DATE) FROM add_to_carts) - {P.RELEASE_DELAY_DAYS}
"""


def _label(table: str, item: str, when: str) -> str:
    return f"coalesce(EXISTS (SELECT 1 FROM {table} a WHERE a.customer_id = s.customer_id AND a.{item} = s.e.item_id AND {when}), false)"


_UTC_DAY = "CAST(timezone('UTC', s.shown_at) AS DATE)"

TRAINING_LABELS_FROM_LOGS_SQL = f"""
SELECT s.shown_at, s.customer_id, CAST(s.position AS INTEGER) AS position, s.e.item_id AS item_id, s.e.is_order AS is_order,
       {_label("item_clicks", "item_id", f"a.click_time >= s.shown_at AND a.click_time < s.shown_at + INTERVAL {24 * P.LABEL_DAYS} HOUR")} AS clicked,
       {_label("add_to_carts", "config_id", f"a.occurred_at >= s.shown_at AND a.occurred_at < s.shown_at + INTERVAL {24 * P.LABEL_DAYS} HOUR")} AS carted,
       {_label("previous_orders", "config_id", f"a.order_date >= {_UTC_DAY} AND a.order_date < {_UTC_DAY} + {P.LABEL_DAYS}")} AS ordered
FROM (SELECT shown_at, customer_id, generate_subscripts(impressions, 1) - 1 AS position, unnest(impressions) AS e FROM timed_impressions) s
WHERE {_UTC_DAY} BETWEEN DATE '{P.LABELLED_FROM}' AND DATE '{P.LABELLED_TO}'
"""

SHOWN_ORDER_QUALITY_SQL = f"""
WITH r AS (
  SELECT {_day('dt')} AS day, list_filter(range(1, len(impressions) + 1), lambda i: coalesce(impressions[i].is_order, false)) AS places FROM impressions
)
SELECT day, count(*) AS rankings, avg(1.0 / places[1]) AS mrr,
       avg(list_sum(list_transform(places, lambda p: 1 / log2(p + 1))) / list_sum(list_transform(range(1, len(places) + 1), lambda p: 1 / log2(p + 1)))) AS ndcg
FROM r WHERE day IS NOT NULL AND len(places) > 0 GROUP BY day
"""

TRAINING_DAY_DRIFT_SQL = f"""
WITH e AS ({TRAINING_SET_BACKFILL_SQL}),
c AS (
  SELECT dt, 'label' AS feature, coalesce(CAST(is_order AS VARCHAR), 'null') AS class FROM e
  UNION ALL SELECT dt, 'history', CASE WHEN {_LENGTH} = 0 THEN 'none' WHEN {_LENGTH} < 10 THEN 'a' WHEN {_LENGTH} < 100 THEN 'b' WHEN {_LENGTH} < 1000 THEN 'c' ELSE 'd' END FROM e
  UNION ALL SELECT dt, 'latest_type', CAST(action_types[1] AS VARCHAR) FROM e
),
days AS (SELECT dt, row_number() OVER (ORDER BY dt) AS i, count(*) AS examples FROM e GROUP BY dt),
shares AS (
  SELECT d.dt, f.feature, f.class, d.examples,
         (SELECT count(*) FROM c WHERE c.dt = d.dt AND c.feature = f.feature AND c.class = f.class) / d.examples AS own,
         (SELECT count(*) FROM c JOIN days b ON b.dt = c.dt WHERE b.i BETWEEN d.i - 7 AND d.i - 1 AND c.feature = f.feature AND c.class = f.class)
           / nullif((SELECT sum(examples) FROM days b WHERE b.i BETWEEN d.i - 7 AND d.i - 1), 0) AS reference
  FROM days d, (SELECT DISTINCT feature, class FROM c) f
)
SELECT dt, feature, any_value(examples) AS examples, sum(abs(own - reference)) / 2 AS distance,
       coalesce(sum(abs(own - reference)) / 2 > {P.DRIFT_LIMIT}, false) AS alert
FROM shares GROUP BY dt, feature
"""
