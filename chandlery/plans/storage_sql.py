"""DuckDB SQL equivalents of the queries in ``chandlery.plans.storage``."""

from chandlery.plans.decoding_sql import LOAD_TYPED
from chandlery.plans.shared_sql import (
    ACCEPTED,
    BAD_VALUES,
    CANDLE,
    DEDUPLICATED,
    KEY,
    VALUES,
    upsert_cte,
)

TABLE_CREATE = "SELECT symbol, count(*) AS row_count FROM candles GROUP BY symbol"

TABLE_PARTITIONS = """
SELECT open_time::DATE AS open_date, symbol, count(*) AS row_count,
       count(DISTINCT "interval") AS intervals,
       min(open_time) AS first_open_time, max(open_time) AS last_open_time
FROM candles GROUP BY ALL"""

TABLE_SCAN = "SELECT * FROM candles"

SCAN_PRUNED = """
SELECT * FROM candles
WHERE symbol = 'ZELQDOVX' AND open_time >= '2024-02-28 12:00:00Z'
  AND open_time < '2024-03-01 12:00:00Z'"""

EARLIEST_CANDLE = f"""
WITH {DEDUPLICATED}
SELECT * FROM kept
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY open_time, "interval") = 1"""

MERGE_UPSERT = (
    f"WITH {ACCEPTED}, {upsert_cte('accepted', 'load_id')} SELECT * FROM upserted"
)

CONCURRENT_UPSERTS = MERGE_UPSERT

SINK_APPEND = (
    f"WITH {ACCEPTED} SELECT * FROM candles UNION ALL SELECT {CANDLE} FROM accepted"
)

UPSERT_RECORDS = f"""
WITH sound AS (FROM ({LOAD_TYPED}) WHERE reason IS NULL AND NOT {BAD_VALUES}),
{upsert_cte("sound", "record_id")}
SELECT * FROM upserted"""

SINK_WRITE_MODES = f"""
WITH {ACCEPTED},
batch AS (SELECT count(DISTINCT ({KEY})) AS size FROM accepted)
SELECT unnest(['append', 'upsert']) AS write_mode, size AS rows_written,
       size + (SELECT count(*) FROM candles) AS table_rows
FROM batch"""

CORRECTED_SYMBOL_WEEK = f"""{MERGE_UPSERT}
WHERE symbol = 'ZELQDOVX' AND open_time >= '2024-02-26 00:00:00Z'
  AND open_time < '2024-03-04 00:00:00Z'"""

_IN_LOAD_ORDER = f"""{ACCEPTED},
in_load_order AS (
    SELECT *, ({VALUES}) AS offered,
           lag(({VALUES})) OVER by_load AS offered_before, row_number() OVER by_load = 1 AS is_first
    FROM accepted WINDOW by_load AS (PARTITION BY {KEY} ORDER BY load_id))"""

MERGE_CHANGE_COUNTS = f"""
WITH {_IN_LOAD_ORDER},
copies AS (SELECT {KEY}, ({VALUES}) AS held, 1 AS present FROM candles),
changes AS (
    SELECT load_id, count(present) = 0 AS is_new,
           bool_and(offered IS NOT DISTINCT FROM held) AS is_same
    FROM (FROM in_load_order WHERE is_first) LEFT JOIN copies USING ({KEY})
    GROUP BY load_id, {KEY}
    UNION ALL
    SELECT load_id, false, offered IS NOT DISTINCT FROM offered_before
    FROM in_load_order WHERE NOT is_first)
SELECT load_id, count(*) AS rows_written, count(*) FILTER (is_new) AS inserted,
       count(*) FILTER (NOT is_new AND NOT is_same) AS updated,
       count(*) FILTER (is_same) AS unchanged
FROM changes GROUP BY load_id"""

CANDLE_REVISION_HISTORY = f"""
WITH {_IN_LOAD_ORDER}
SELECT {CANDLE}, row_number() OVER by_version::INT AS version_no, load_id, loaded_at AS valid_from,
       lead(loaded_at) OVER by_version AS valid_to
FROM in_load_order WHERE is_first OR offered IS DISTINCT FROM offered_before
WINDOW by_version AS (PARTITION BY {KEY} ORDER BY load_id)"""


def _as_of_sql(as_of_date: str) -> str:
    return f"""
WITH {ACCEPTED},
in_time AS (
    SELECT * FROM accepted QUALIFY max(loaded_at) OVER (PARTITION BY load_id) < '{as_of_date} 00:00:00Z'),
{upsert_cte("in_time", "load_id")}"""


TABLE_AS_OF = f"{_as_of_sql('2024-03-01')} SELECT * FROM upserted"

TABLE_CHANGES = f"""{_as_of_sql("2024-06-01")},
earlier AS ({TABLE_AS_OF}),
changed AS (
    SELECT {KEY}, 'inserted' AS change FROM upserted ANTI JOIN earlier USING ({KEY})
    UNION
    SELECT {KEY}, 'corrected' FROM (FROM earlier EXCEPT FROM upserted))
SELECT {KEY}, change, max(load_id) AS load_id FROM changed JOIN in_time USING ({KEY}) GROUP BY ALL
"""

COMPACT_TABLE = f"WITH {DEDUPLICATED} SELECT * FROM kept"

REFRESH_DAILY_ROLLUP = f"""
WITH {DEDUPLICATED}, {ACCEPTED}, {upsert_cte("accepted", "load_id", stored="kept")}
SELECT symbol, "interval", open_time::DATE AS open_date, count(*) AS candle_count,
       arg_min(open, open_time) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, open_time) AS close, sum(volume) AS volume
FROM upserted GROUP BY ALL"""

ARCHIVE_RAW_RESPONSES = """
SELECT sent_at::DATE AS sent_date, symbol,
       CASE WHEN today - sent_at::DATE >= 90 THEN 'archive' ELSE 'live' END AS tier,
       count(*) AS responses, sum(coalesce(strlen(body), 0))::BIGINT AS body_bytes
FROM (SELECT DISTINCT *, max(sent_at::DATE) OVER () AS today FROM feed_responses)
GROUP BY ALL"""
