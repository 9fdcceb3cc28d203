"""DuckDB SQL batch queries equivalent to the final results of ``chandlery.plans.streams``."""

from chandlery.plans.shared_sql import (
    BAD_OHLC,
    BAD_VALUES,
    CANDLE,
    KEY,
    LAST_LOADED,
    NULL_CRITICAL,
    REQUESTS,
    WIRE,
    find_gaps_sql,
)
from chandlery.plans.storage_sql import MERGE_UPSERT

STREAM_PAGED_SOURCE = f"WITH {WIRE} SELECT * FROM page_rows"

STREAM_INGEST_PAGES = f"""
WITH {WIRE},
failed AS (
    SELECT request_id, call_no FROM page_rows GROUP BY request_id, call_no, {KEY}
    HAVING count(*) > 1 OR bool_or({BAD_VALUES}))
SELECT {CANDLE} FROM page_rows ANTI JOIN failed USING (request_id, call_no)
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY request_id DESC, call_no DESC) = 1"""

STREAM_LATE_CORRECTIONS = MERGE_UPSERT

STREAM_QUALITY_MONITOR = f"""
SELECT date_trunc('hour', loaded_at) AS hour_start, count(*) AS total_rows,
       count(*) FILTER {NULL_CRITICAL} AS null_rows, count(*) FILTER {BAD_OHLC} AS ohlc_rows,
       count(*) FILTER (open_time >= close_time) AS time_rows,
       count(*) FILTER (volume < 0) AS volume_rows,
       count(*) FILTER ({NULL_CRITICAL} OR {BAD_VALUES}) AS bad_rows
FROM candle_loads GROUP BY hour_start"""

STREAM_HOURLY_ROLLUP = f"""
WITH {LAST_LOADED}
SELECT symbol, date_trunc('hour', open_time) AS hour_start, count(*) AS pieces,
       arg_min(open, open_time) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, open_time) AS close, sum(volume) AS volume
FROM last_loaded WHERE "interval" = '1m' GROUP BY ALL"""

STREAM_LATEST_CANDLE = f"""
WITH {LAST_LOADED}
SELECT load_id, {CANDLE} FROM last_loaded
QUALIFY open_time = max(open_time) OVER (PARTITION BY symbol, "interval")"""

STREAM_OPEN_GAPS = find_gaps_sql("candle_loads")

STREAM_FEED_INCIDENTS = """
WITH failed AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY symbol ORDER BY sent_at) + INTERVAL 5 MINUTE
                  AS after_pause
    FROM (SELECT DISTINCT * FROM feed_responses WHERE http_status IS DISTINCT FROM 200)),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY symbol ORDER BY sent_at) AS incident
    FROM failed)
SELECT symbol, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS failures,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status IS NULL) AS timeouts
FROM numbered GROUP BY symbol, incident"""

STREAM_STALLED_REQUESTS = f"""
WITH {REQUESTS}
SELECT valid.request_id, submitted_at, min(sent_at) AS first_page_at,
       epoch_ms(min(sent_at)) - epoch_ms(submitted_at) AS delay_ms, count(sent_at) = 0 AS stalled
FROM valid LEFT JOIN feed_responses answer
  ON answer.request_id = valid.request_id AND http_status = 200
 AND sent_at BETWEEN submitted_at AND submitted_at + INTERVAL 10 MINUTE
GROUP BY valid.request_id, submitted_at"""

STREAM_FETCH_PROGRESS = f"""
WITH {WIRE},
pages AS (
    SELECT request_id, call_no, count(*) AS candles,
           epoch_ms(arg_max(close_time, row_no)) + 1 AS next_ms
    FROM page_rows GROUP BY ALL),
states AS (
    SELECT *, CASE
        WHEN http_status = 200 THEN if(next_ms <= end_ms, 'fetching', 'finished')
        WHEN count(*) OVER (PARTITION BY request_id, start_ms) >= 5 THEN 'failed'
        ELSE 'waiting' END AS state
    FROM calls LEFT JOIN pages USING (request_id, call_no))
SELECT request_id, count(candles) AS pages, coalesce(sum(candles), 0)::BIGINT AS candle_count,
       arg_max(next_ms, call_no) AS next_cursor_ms, count(*) FILTER (http_status = 429) AS waits,
       sum(if(http_status = 429, coalesce(retry_after_s, 60), 0))::BIGINT AS wait_s,
       if(bool_or(http_status NOT IN (200, 429))
              OR request_id IN (SELECT request_id FROM malformed),
          'failed', arg_max(state, call_no)) AS state
FROM states GROUP BY request_id"""
