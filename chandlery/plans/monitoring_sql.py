"""DuckDB SQL reference queries for ``chandlery.plans.monitoring``."""

from chandlery.plans.shared_sql import (
    KEY,
    INTERVAL_LABELS,
    LAST_LOADED,
    REQUESTS,
    WIRE,
    find_gaps_sql,
    period_index_sql,
    period_start_sql,
)

PAGE_PROGRESS = f"""
WITH {WIRE}
SELECT request_id, call_no, row_number() OVER so_far::INT AS page_no, count(*) AS candle_count,
       sum(count(*)) OVER so_far::BIGINT AS running_total,
       arg_max(open_time, row_no) AS last_open_time,
       epoch_ms(arg_max(close_time, row_no)) + 1 AS next_cursor_ms
FROM page_rows GROUP BY request_id, call_no
WINDOW so_far AS (PARTITION BY request_id ORDER BY call_no)"""

PAGES_TO_REFETCH = f"""
WITH {WIRE},
good AS (
    SELECT * FROM calls ANTI JOIN malformed USING (request_id, call_no) WHERE http_status = 200)
SELECT request_id, start_ms, symbol, "interval", end_ms, count(*) OVER at_cursor AS attempts,
       http_status AS last_status,
       CASE WHEN http_status = 200 THEN 'malformed'
            WHEN http_status != 429 THEN 'refused'
            WHEN count(*) OVER at_cursor >= 5 THEN 'retries_exhausted'
            ELSE 'interrupted' END AS cause
FROM calls ANTI JOIN good USING (request_id, start_ms)
WINDOW at_cursor AS (PARTITION BY request_id, start_ms)
QUALIFY call_no = max(call_no) OVER at_cursor"""

FEED_HEALTH_DAILY = """
WITH calls AS (
    SELECT DISTINCT *, call_no > min(call_no) OVER (PARTITION BY request_id, start_ms) AS is_retry
    FROM feed_responses),
days AS (
    SELECT sent_at::DATE AS sent_date, count(*) AS calls, count(*) FILTER (http_status = 200) AS ok,
           count(*) FILTER (http_status = 429) AS throttled,
           count(*) FILTER (http_status IS NULL) AS timeouts,
           count(*) FILTER (http_status NOT IN (200, 429)) AS errors,
           count(*) FILTER (is_retry) AS retries,
           coalesce(sum(coalesce(retry_after_s, 60)) FILTER (http_status = 429), 0)::BIGINT
               AS wait_s,
           list(elapsed_ms ORDER BY elapsed_ms) FILTER (http_status = 200) AS times
    FROM calls GROUP BY sent_date)
SELECT * EXCLUDE (times), times[(ok * 50 + 99) // 100] AS p50_ms,
       times[(ok * 99 + 99) // 100] AS p99_ms
FROM days"""

RATE_BUDGET_USAGE = """
WITH calls AS (
    SELECT *, count(*) OVER (
        ORDER BY epoch_us(sent_at) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS pressure
    FROM (SELECT DISTINCT request_id, call_no, sent_at FROM feed_responses))
SELECT date_trunc('minute', sent_at) AS minute_start, count(*) AS calls,
       count(DISTINCT request_id) AS runs, max(pressure) AS peak_calls,
       max(pressure) > 1200 AS over_budget
FROM calls GROUP BY minute_start"""

REQUEST_COVERAGE = f"""
WITH {REQUESTS},
periods AS (
    SELECT *, unnest(generate_series({period_index_sql("epoch_ms(start_ms)")},
                                     {period_index_sql("epoch_ms(end_ms)")})) AS period
    FROM valid),
starts AS (
    SELECT request_id, symbol, "interval", {period_start_sql("period")} AS open_time FROM periods
    WHERE epoch_ms(open_time) BETWEEN start_ms AND end_ms),
found AS (
    SELECT * FROM starts LEFT JOIN (SELECT DISTINCT {KEY}, 1 AS held FROM candles) USING ({KEY}))
SELECT request_id, count(open_time) AS expected, count(held) AS present,
       count(open_time) = count(held) AS covered
FROM valid LEFT JOIN found USING (request_id) GROUP BY request_id"""

SERIES_FRESHNESS = """
WITH series AS (
    SELECT symbol, "interval", count(DISTINCT open_time) AS candle_count,
           min(open_time) AS first_open_time, max(open_time) AS last_open_time,
           epoch_ms(max(close_time)) + 1 AS next_start_ms
    FROM candles GROUP BY ALL)
SELECT series.*, max(next_start_ms) OVER (PARTITION BY "interval") - next_start_ms AS behind_ms,
       CASE WHEN listed_at IS NULL THEN 'unknown'
            WHEN delisted_at IS NULL THEN 'listed' ELSE 'delisted' END AS listing
FROM series LEFT JOIN markets USING (symbol)"""

SERIES_GAPS = find_gaps_sql("candles")

BACKFILL_PLAN = f"""
WITH {INTERVAL_LABELS},
stored AS (
    SELECT symbol, "interval", 86400000 // length AS periods, open_time::DATE AS day,
           count(DISTINCT {period_index_sql("open_time")}) AS filled
    FROM candles JOIN labels USING ("interval") WHERE length <= 86400000 GROUP BY ALL),
calendar AS (
    SELECT symbol, "interval", periods,
           unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM stored GROUP BY symbol, "interval", periods),
incomplete AS (
    SELECT *, day - row_number() OVER (PARTITION BY symbol, "interval" ORDER BY day)::INT AS island
    FROM calendar LEFT JOIN stored USING (symbol, "interval", periods, day)
    WHERE filled IS DISTINCT FROM periods)
SELECT symbol, "interval", min(day) AS start_date, max(day) AS end_date,
       sum(periods - coalesce(filled, 0))::BIGINT AS missing,
       ceil(sum(periods) / 1000)::BIGINT AS pages
FROM incomplete GROUP BY symbol, "interval", island"""

CATCH_UP_PLAN = f"""
WITH {INTERVAL_LABELS},
series AS (
    SELECT symbol, "interval", epoch_ms(max(close_time)) AS last_ms,
           max(last_ms) OVER (PARTITION BY "interval") AS freshest_ms
    FROM candles SEMI JOIN labels USING ("interval") GROUP BY symbol, "interval")
SELECT symbol, "interval", epoch_ms(last_ms + 1)::DATE AS start_date,
       epoch_ms(freshest_ms)::DATE AS end_date
FROM series JOIN markets USING (symbol) WHERE delisted_at IS NULL AND last_ms < freshest_ms"""

UNFINISHED_CANDLES = f"""
WITH {LAST_LOADED}
SELECT {KEY}, load_id, loaded_at, close_time, epoch_ms(close_time) - epoch_ms(loaded_at) AS early_ms
FROM last_loaded WHERE loaded_at <= close_time"""
