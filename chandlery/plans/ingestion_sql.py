"""DuckDB SQL reference queries for ``chandlery.plans.ingestion``."""

from chandlery.plans.shared_sql import (
    ACCEPTED,
    BAD_VALUES,
    CANDLE,
    KEY,
    REQUESTS,
    LENIENT_REQUESTS,
    WIRE,
    upsert_cte,
)

VALIDATE_REQUESTS = f"""
WITH {LENIENT_REQUESTS}
SELECT request_id, symbol, "interval", write_mode, dry_run, batch_size, start_ms, end_ms, reason
FROM requests"""

DAY_RANGE_BOUNDS = f"""
WITH {REQUESTS}
SELECT request_id, start_date, end_date, start_ms, end_ms
FROM ingest_requests JOIN requests USING (request_id)"""

PLAN_FETCH_SLICES = f"""
WITH {REQUESTS},
starts AS (
    SELECT *, batch_size * length AS width,
           unnest(generate_series(start_ms, end_ms, batch_size * length)) AS slice_start
    FROM valid)
SELECT request_id, (slice_start - starts.start_ms) // width + 1 AS slice_no, symbol, "interval",
       slice_start AS start_ms, least(slice_start + width - 1, end_ms) AS end_ms
FROM starts"""

COALESCE_REQUEST_RANGES = f"""
WITH {REQUESTS},
asked AS (
    SELECT request_id, symbol, "interval",
           epoch_ms(unnest(generate_series(start_ms, end_ms, 86400000)))::DATE AS day
    FROM valid WHERE NOT dry_run),
islands AS (
    SELECT *, day - dense_rank() OVER (PARTITION BY symbol, "interval" ORDER BY day)::INT AS island
    FROM asked)
SELECT symbol, "interval", min(day) AS first_date, max(day) AS last_date,
       count(DISTINCT request_id) AS requests, count(*) - count(DISTINCT day) AS days_saved
FROM islands GROUP BY symbol, "interval", island"""

SOURCE_PAGED_RANGE = f"""
WITH RECURSIVE {REQUESTS}, {WIRE},
attempts AS (
    SELECT * FROM calls
    QUALIFY row_number() OVER (PARTITION BY request_id, start_ms ORDER BY call_no) <= 5),
answers AS (
    SELECT * FROM attempts WHERE http_status != 429
    QUALIFY row_number() OVER (PARTITION BY request_id, start_ms ORDER BY call_no) = 1),
good_pages AS (
    SELECT request_id, call_no, start_ms, epoch_ms(arg_max(close_time, row_no)) + 1 AS next_ms
    FROM answers ANTI JOIN malformed USING (request_id, call_no)
    LEFT JOIN wire USING (request_id, call_no)
    WHERE http_status = 200 GROUP BY ALL),
walk AS (
    SELECT request_id, 0 AS page_no, NULL::INT AS call_no, start_ms AS cursor_ms, end_ms FROM valid
    UNION ALL
    SELECT walk.request_id, page_no + 1, page.call_no, page.next_ms, end_ms
    FROM walk JOIN good_pages page ON page.request_id = walk.request_id AND start_ms = cursor_ms
    WHERE cursor_ms <= end_ms AND (next_ms IS NULL OR next_ms > cursor_ms))
SELECT request_id, page_no, row_no, {CANDLE}
FROM walk JOIN wire USING (request_id, call_no)
WHERE request_id IN (SELECT request_id FROM walk WHERE cursor_ms IS NULL OR cursor_ms > end_ms)"""

RESUME_BROKEN_FETCHES = f"""
WITH RECURSIVE {WIRE},
feed AS MATERIALIZED (
    SELECT {CANDLE}, epoch_ms(open_time) AS open_ms FROM wire
    QUALIFY row_number() OVER (
        PARTITION BY {KEY} ORDER BY request_id DESC, call_no DESC, row_no DESC) = 1),
good AS (FROM calls ANTI JOIN malformed USING (request_id, call_no) WHERE http_status = 200),
resumed AS (
    SELECT * FROM calls ANTI JOIN good USING (request_id, start_ms)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY start_ms, call_no DESC) = 1),
walk AS (
    SELECT request_id, symbol, "interval", end_ms, page_limit, 1 AS page_no, start_ms AS cursor_ms
    FROM resumed WHERE page_limit > 0
    UNION ALL
    SELECT request_id, symbol, "interval", end_ms, page_limit, page_no + 1,
           epoch_ms(list(close_time ORDER BY open_time)[least(count(*), page_limit)]) + 1 AS next_ms
    FROM walk JOIN feed USING (symbol, "interval") WHERE open_ms BETWEEN cursor_ms AND end_ms
    GROUP BY request_id, symbol, "interval", end_ms, page_limit, page_no, cursor_ms
    HAVING next_ms > cursor_ms)
SELECT request_id, page_no,
       row_number() OVER (PARTITION BY request_id, page_no ORDER BY open_time)::INT AS row_no,
       cursor_ms, {CANDLE}
FROM walk JOIN feed USING (symbol, "interval") WHERE open_ms BETWEEN cursor_ms AND end_ms
QUALIFY row_no <= page_limit"""

_RUNS = f"""{WIRE},
sizes AS (SELECT request_id, count(*) AS fetched FROM wire GROUP BY request_id),
outcomes AS (
    SELECT request_id, write_mode, fetched, CASE
        WHEN reason IS NOT NULL THEN 'invalid_request'
        WHEN request_id IN (
            SELECT request_id FROM calls GROUP BY request_id
            HAVING arg_max(coalesce(http_status, 0), call_no) != 200
                OR bool_or(http_status NOT IN (200, 429))) THEN 'fetch_failed'
        WHEN request_id IN (SELECT request_id FROM malformed) THEN 'parse_failed'
        WHEN fetched IS NULL THEN 'empty'
        WHEN dry_run THEN 'dry_run'
        WHEN request_id IN (
            SELECT request_id FROM wire GROUP BY request_id, {KEY}
            HAVING count(*) > 1 OR bool_or({BAD_VALUES})) THEN 'check_failed'
        ELSE 'written' END AS outcome
    FROM requests LEFT JOIN sizes USING (request_id)),
written AS (SELECT * FROM wire JOIN outcomes USING (request_id) WHERE outcome = 'written')"""

_OUTCOMES = f"{REQUESTS}, {_RUNS}"

INGEST_RUN_OUTCOMES = f"""
WITH {_OUTCOMES}
SELECT request_id, outcome, CASE WHEN outcome = 'written' THEN fetched ELSE 0 END AS rows_written,
       outcome IN ('written', 'dry_run') AS succeeded
FROM outcomes"""

INGEST_DRY_RUN = f"""
WITH {_OUTCOMES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY call_no, row_no)::INT AS place
    FROM wire JOIN outcomes USING (request_id)
    WHERE outcome IN ('dry_run', 'check_failed', 'written'))
SELECT request_id, place AS row_no, fetched, {KEY}, open, high, low, close, volume
FROM numbered WHERE place <= 5"""

INGEST_APPEND = (
    f"WITH {_OUTCOMES} SELECT {CANDLE} FROM written WHERE write_mode = 'append'"
)

INGEST_UPSERT = f"""
WITH {_OUTCOMES}, {upsert_cte("(FROM written WHERE write_mode = 'upsert')", "request_id")}
SELECT * FROM upserted"""


def _table_after_runs_sql(base_table: str, requests_cte: str = REQUESTS) -> str:
    """Build SQL for all inserted rows, each updated by its key's latest subsequent upsert, if any."""
    return f"""
WITH {requests_cte}, {_RUNS},
history AS (
    SELECT {CANDLE}, 'append' AS write_mode, NULL AS request_id FROM {base_table}
    UNION ALL
    SELECT {CANDLE}, write_mode, request_id FROM written),
added AS (
    SELECT * FROM history
    QUALIFY write_mode = 'append'
         OR row_number() OVER (PARTITION BY {KEY} ORDER BY request_id NULLS FIRST) = 1),
last_upserts AS (
    SELECT * FROM history WHERE write_mode = 'upsert'
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY request_id DESC) = 1),
final_rows AS (
    SELECT unnest(CASE WHEN last_upserts.request_id IS NULL
                         OR last_upserts.request_id < added.request_id
                       THEN added ELSE last_upserts END)
    FROM added LEFT JOIN last_upserts USING ({KEY}))
SELECT {CANDLE} FROM final_rows"""


INGEST_JOB = _table_after_runs_sql("candles")

INGEST_RESTART = _table_after_runs_sql("(FROM wire WHERE false)")

INGEST_INTO_CATALOG = f"""
WITH queued AS ({_table_after_runs_sql("(FROM wire WHERE false)", LENIENT_REQUESTS)}),
{ACCEPTED}, {upsert_cte("accepted", "load_id", "queued")}
SELECT open_time::DATE AS open_date, symbol, count(*) AS row_count, sum(volume) AS volume,
       count(*) FILTER (open_time >= '2024-02-28 12:00:00Z' AND open_time < '2024-03-01 12:00:00Z')
           AS range_rows
FROM upserted GROUP BY ALL"""
