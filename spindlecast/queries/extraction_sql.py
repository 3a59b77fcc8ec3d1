"""DuckDB reference queries for `extraction`, run against views named after the input tables."""

from spindlecast.schemas import LEGACY_SIGNALS
from spindlecast.signals import SIGNALS

IN_PERIOD = "event_time::DATE BETWEEN DATE '2021-01-01' AND DATE '2022-12-31'"
SIGNAL_PIVOT_COLUMNS = ", ".join(
    f"max(hours) FILTER (WHERE tag_name = '{signal}') AS {signal}" for signal in SIGNALS
)

_DATE_PATTERN = r"(?:[1-9]\d\d\d|0[1-9]\d\d|00[1-9]\d|000[1-9])-\d\d-\d\d"
_TIME_PATTERN = r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def _parse_double_sql(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                      AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def _extract_attribute_sql(name: str) -> str:
    first_match = (
        rf"list_filter(attributes, lambda a: regexp_matches(a, '(?i)^{name}\s*='))[1]"
    )
    return rf"""regexp_extract({first_match}, '(?s)^[^=]*=\s*.(.*).$', 1)"""


CATALOGUE_ENTRIES = """
SELECT 'machines' AS catalogue, machine_id AS entry_id, machine_name AS entry_name, plant_id, NULL::INT AS tag_order,
       nullif(count(machine_name) OVER (PARTITION BY plant_id, machine_name), 0) AS name_uses
FROM machines
UNION ALL
SELECT 'signal_tags', tag_id, tag_name, NULL, tag_order, count(*) OVER (PARTITION BY tag_name) FROM signal_tags
"""

REQUEST_PLAN = """
SELECT machine_id, tag_id, plant_id, machine_name, tag_name, '121.' || tag_id || '.SCHED_PRIO.HOUR' AS signal_key,
       '2021-01-01 00:00:00' AS range_start, '2022-12-31 23:59:59' AS range_end
FROM (SELECT *, unnest((SELECT list(tag_id) FROM signal_tags)) AS tag_id FROM machines) JOIN signal_tags USING (tag_id)
"""

_REQUEST_OUTCOMES = f"""
SELECT machine_id, tag_id, plant_id,
       CASE WHEN payload IS NULL THEN 'failed' WHEN http_status >= 400 THEN 'http_error' ELSE 'ok' END AS outcome,
       coalesce(attempt, 5) AS attempts, response_id, http_status, payload
FROM ({REQUEST_PLAN}) LEFT JOIN (
    SELECT * FROM responses WHERE attempt BETWEEN 1 AND 5 AND payload IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY machine_id, tag_id ORDER BY attempt, response_id) = 1
) USING (machine_id, tag_id)
"""

FETCH_OUTCOMES = f"""
SELECT machine_id, tag_id, outcome, attempts, response_id, length(payload) AS payload_chars FROM ({_REQUEST_OUTCOMES})
"""


def _parse_items_sql(responses_sql: str) -> str:
    return rf"""
WITH documents AS (
    SELECT *, regexp_extract_all(regexp_replace(payload, '(?s)<!--.*?(-->|$)', '<!>', 'g'),
                                 '(?i)<item(?:[\s/](?:[^<>"'']|=\s*"[^"]*"|=\s*''[^'']*'')*)?>') AS found
    FROM ({responses_sql})),
tags AS (SELECT * EXCLUDE (payload, found), generate_subscripts(found, 1)::INT AS item_no, unnest(found) AS item_text
         FROM documents),
split AS (SELECT *, regexp_extract_all(item_text, '[^\s="'']+\s*=\s*(?:"[^"]*"|''[^'']*'')') AS attributes FROM tags),
texts AS (SELECT *, try(url_decode({_extract_attribute_sql("event_time")})) AS time_text, {_extract_attribute_sql("value")} AS value_text
          FROM split),
typed AS (
    SELECT *, CASE WHEN regexp_full_match(time_text, '{_DATE_PATTERN}{_TIME_PATTERN}\.\d{{1,6}}')
                   THEN try_cast(time_text[:19] AS TIMESTAMP) END AS event_time,
           {_parse_double_sql("value_text")} / 3600000 AS hours
    FROM texts)
SELECT *, CASE WHEN event_time IS NULL THEN 'bad_time' WHEN hours IS NULL THEN 'bad_value' END AS reject_reason
FROM typed
"""


_ITEMS = _parse_items_sql(f"FROM ({_REQUEST_OUTCOMES}) WHERE outcome = 'ok'")

RESPONSE_ITEMS = f"SELECT machine_id, tag_id, item_no, event_time, hours, reject_reason FROM ({_ITEMS})"

EXTRACTION_REJECTS = f"""
SELECT machine_id, tag_id, response_id, http_status, item_no, reject_reason AS reason, item_text
FROM ({_ITEMS}) WHERE reject_reason IS NOT NULL
UNION ALL
SELECT machine_id, tag_id, response_id, http_status, NULL, outcome, NULL
FROM ({_REQUEST_OUTCOMES}) WHERE outcome <> 'ok'
"""


def _deduplicate_items_sql(items_sql: str) -> str:
    return f"""
SELECT machine_id, plant_id, event_time, tag_name, hours
FROM ({items_sql}) JOIN signal_tags USING (tag_id)
WHERE reject_reason IS NULL AND {IN_PERIOD}
QUALIFY row_number() OVER (PARTITION BY machine_id, event_time, tag_name
                           ORDER BY tag_order DESC, tag_id DESC, item_no DESC) = 1
"""


DEDUPLICATED_ITEMS = _deduplicate_items_sql(_ITEMS)

_REPLIES_AFTER_BACKFILL = f"""
SELECT machine_id, tag_id, plant_id, payload FROM ({_REQUEST_OUTCOMES}) WHERE outcome = 'ok'
UNION ALL
SELECT machine_id, tag_id, plant_id, responses.payload
FROM ({_REQUEST_OUTCOMES}) JOIN responses USING (machine_id, tag_id)
WHERE outcome <> 'ok' AND attempt > attempts AND responses.payload IS NOT NULL
  AND (responses.http_status IS NULL OR responses.http_status < 400)
QUALIFY row_number() OVER (PARTITION BY machine_id, tag_id ORDER BY attempt, responses.response_id) = 1
"""

BACKFILLED_CELLS = f"""
SELECT machine_id, event_time, tag_name, later.plant_id, earlier.hours AS old_hours, later.hours AS new_hours
FROM ({_deduplicate_items_sql(_parse_items_sql(_REPLIES_AFTER_BACKFILL))}) later
LEFT JOIN ({DEDUPLICATED_ITEMS}) earlier USING (machine_id, event_time, tag_name)
WHERE earlier.hours IS DISTINCT FROM later.hours
"""

EXTRACTED_SIGNALS = f"""
SELECT machine_id, machine_name, plant_id, event_time, {SIGNAL_PIVOT_COLUMNS}
FROM ({DEDUPLICATED_ITEMS}) JOIN machines USING (machine_id, plant_id) GROUP BY 1, 2, 3, 4
"""

EXTRACTION_QUALITY = f"""
WITH items AS ({_ITEMS}),
requests AS (SELECT *, response_id IN (SELECT response_id FROM items) AS has_items FROM ({_REQUEST_OUTCOMES})),
events AS (
    SELECT plant_id, 'plant' AS kind FROM machines
    UNION ALL SELECT plant_id, unnest(['request', outcome, if(attempts > 1, 'retried', NULL),
                                       if(outcome = 'ok' AND NOT has_items, 'empty', NULL)]) FROM requests
    UNION ALL SELECT plant_id, unnest(['item', coalesce(reject_reason, if({IN_PERIOD}, 'good', 'out_of_period'))])
              FROM items
    UNION ALL SELECT plant_id, 'stored' FROM ({DEDUPLICATED_ITEMS}))
SELECT plant_id,
       count(*) FILTER (kind = 'request') AS n_requests, count(*) FILTER (kind = 'retried') AS n_retried,
       count(*) FILTER (kind = 'failed') AS n_failed, count(*) FILTER (kind = 'http_error') AS n_http_error,
       count(*) FILTER (kind = 'empty') AS n_empty, count(*) FILTER (kind = 'item') AS n_items,
       count(*) FILTER (kind = 'bad_time') AS n_bad_time, count(*) FILTER (kind = 'bad_value') AS n_bad_value,
       count(*) FILTER (kind = 'out_of_period') AS n_out_of_period, count(*) FILTER (kind = 'stored') AS n_stored,
       count(*) FILTER (kind = 'good') - n_stored AS n_overwritten
FROM events GROUP BY 1
"""

LEGACY_LINES = f"""
WITH typed AS (
    SELECT line_id, plant_id,
           CASE WHEN regexp_full_match(s.event_time, ' *{_DATE_PATTERN}(?:{_TIME_PATTERN})? *')
                THEN try_cast(trim(s.event_time, ' ') AS TIMESTAMP) END AS event_time,
           {", ".join(f"{_parse_double_sql(f's.{signal}')} AS {signal}" for signal in LEGACY_SIGNALS)},
           len(list_filter([{", ".join(f"s.{signal}" for signal in LEGACY_SIGNALS)}],
                           lambda cell: trim(cell, ' ') NOT IN ('', 'NaN'))) AS n_filled
    FROM legacy_sheets s)
SELECT * EXCLUDE (n_filled),
       CASE WHEN event_time IS NULL THEN 'bad_time'
            WHEN list_count([{", ".join(LEGACY_SIGNALS)}]) < n_filled THEN 'bad_value' END AS reject_reason
FROM typed
"""
