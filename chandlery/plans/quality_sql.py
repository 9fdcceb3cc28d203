"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``chandlery.plans.quality``."""

from chandlery.plans.shared_sql import (
    BAD_OHLC,
    BAD_VALUES,
    CANDLE,
    DEDUPLICATED,
    KEY,
    INTERVAL_LABELS,
    NULL_CRITICAL,
    NULL_REQUIRED,
    VALUE_NAMES,
    WIRE,
    period_index_sql,
    period_start_sql,
)

_CHECK_RESULTS = f"""
null_counts AS (
    SELECT load_id, place, column_name, count(*) FILTER (is_null) AS nulls
    FROM (SELECT load_id, unnest(range(7)) AS place,
                 unnest(['open_time', 'close_time', 'symbol', 'open', 'high', 'low', 'close'])
                     AS column_name,
                 unnest([open_time IS NULL, close_time IS NULL, symbol IS NULL, open IS NULL,
                         high IS NULL, low IS NULL, close IS NULL]) AS is_null
          FROM candle_loads)
    GROUP BY ALL),
totals AS (
    SELECT load_id, count(*) AS total_rows,
           count(*) FILTER {BAD_OHLC} AS bad_ohlc,
           count(*) FILTER (open_time >= close_time) AS bad_times,
           count(*) FILTER (volume < 0) AS bad_volume,
           count(*) - count(DISTINCT ({KEY})) AS surplus,
           count(*) FILTER ("interval" IS NULL OR volume IS NULL) AS unstorable,
           count(DISTINCT ({KEY})) FILTER (({NULL_CRITICAL} OR {BAD_VALUES}) IS NOT TRUE) AS clean
    FROM candle_loads GROUP BY load_id),
checks (load_id, check_no, check_name, violations, message) AS (
    SELECT load_id, 1, 'no_nulls_in_critical_columns', sum(nulls)::BIGINT,
           'Null values found: {{' || string_agg('''' || column_name || ''': ' || nulls, ', '
                                                 ORDER BY place) FILTER (nulls > 0) || '}}'
    FROM null_counts GROUP BY load_id
    UNION ALL
    SELECT load_id, 2, 'ohlc_consistency', bad_ohlc,
           bad_ohlc || ' rows violate OHLC consistency (high >= open/close/low)' FROM totals
    UNION ALL
    SELECT load_id, 3, 'timestamps_ordered', bad_times,
           bad_times || ' rows have open_time >= close_time' FROM totals
    UNION ALL
    SELECT load_id, 4, 'non_negative_volume', bad_volume,
           bad_volume || ' rows have negative volume' FROM totals
    UNION ALL
    SELECT load_id, 5, 'no_duplicate_keys', surplus,
           surplus || ' duplicate rows on (symbol, interval, open_time)' FROM totals)"""

QUALITY_REPORT = f"""
WITH {_CHECK_RESULTS}
SELECT load_id, check_no, check_name, violations,
       CASE WHEN violations > 0 THEN message END AS message, total_rows,
       max(violations) OVER (PARTITION BY load_id) = 0 AS passed, clean / total_rows AS pass_rate
FROM checks JOIN totals USING (load_id)"""

QUALITY_GATE = f"""
WITH {_CHECK_RESULTS},
failures AS (
    SELECT * FROM (FROM checks
                   UNION ALL
                   SELECT load_id, 6, 'required_columns', unstorable, NULL FROM totals)
    WHERE violations > 0
    QUALIFY row_number() OVER (PARTITION BY load_id ORDER BY check_no) = 1)
SELECT load_id, total_rows, check_name IS NULL AS accepted, check_name AS failed_check,
       coalesce(violations, 0) AS violations
FROM totals LEFT JOIN failures USING (load_id)"""

QUARANTINE_LOAD_ROWS = f"""
SELECT load_id, {CANDLE}, {NULL_REQUIRED} AS null_required, {BAD_OHLC} IS TRUE AS bad_ohlc,
       (open_time >= close_time) IS TRUE AS bad_times, (volume < 0) IS TRUE AS bad_volume,
       count(*) OVER (PARTITION BY load_id, {KEY}) > 1 AS repeated_key
FROM candle_loads
QUALIFY null_required OR bad_ohlc OR bad_times OR bad_volume OR repeated_key"""

ROW_COUNT = "SELECT load_id, count(*) AS total_rows FROM candle_loads GROUP BY load_id"

CHECK_NULLS = f"WITH {_CHECK_RESULTS} SELECT load_id, column_name, nulls FROM null_counts WHERE nulls > 0"


def _violation_count_sql(count_col: str) -> str:
    return f"WITH {_CHECK_RESULTS} SELECT load_id, total_rows, {count_col} AS violations FROM totals"


CHECK_OHLC = _violation_count_sql("bad_ohlc")
CHECK_TIME_ORDER = _violation_count_sql("bad_times")
CHECK_VOLUME = _violation_count_sql("bad_volume")
CHECK_DUPLICATES = _violation_count_sql("surplus")

DISTINCT_KEYS = f"SELECT DISTINCT {KEY} FROM candles"

DUPLICATE_KEYS = f"""
SELECT {KEY}, count(*) AS copies, count(*) - 1 AS surplus, count(DISTINCT ({CANDLE})) AS versions
FROM candles GROUP BY ALL HAVING count(*) > 1"""

AUDIT_TABLE_RULES = f"""
WITH {INTERVAL_LABELS},
placed AS (
    SELECT *, {period_index_sql("open_time")} AS period FROM candles LEFT JOIN labels USING ("interval")),
flags AS (
    SELECT symbol, open_time, {BAD_OHLC} AS ohlc_consistency,
           open_time >= close_time AS timestamps_ordered, volume < 0 AS non_negative_volume,
           open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 AS positive_prices,
           (taker_buy_base_volume > volume) IS TRUE AS taker_within_volume,
           (open_time = {period_start_sql("period")}
            AND close_time + INTERVAL 1 MILLISECOND = {period_start_sql("period + 1")})
               IS NOT TRUE AS whole_period,
           symbol NOT IN (SELECT symbol FROM markets) AS known_market
    FROM placed)
SELECT symbol, rule_name, count(*) AS total_rows, count(*) FILTER (broken) AS violations,
       min(open_time) FILTER (broken) AS first_violation
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (symbol, open_time)) INTO NAME rule_name VALUE broken)
GROUP BY ALL"""

RECONCILE_INTERVALS = f"""
WITH {DEDUPLICATED},
pairings (whole_label, piece_label, needed, length) AS (
    VALUES ('1m', '1s', 60, INTERVAL 1 MINUTE), ('1h', '1m', 60, INTERVAL 1 HOUR),
           ('1d', '1h', 24, INTERVAL 24 HOUR))
SELECT whole.symbol, whole."interval", whole.open_time, count(*) AS pieces,
       sum(piece.volume) AS pieces_volume,
       CASE WHEN count(*) != needed THEN 'incomplete'
            WHEN whole.open = arg_min(piece.open, piece.open_time)
             AND whole.close = arg_max(piece.close, piece.open_time)
             AND whole.high = max(piece.high) AND whole.low = min(piece.low)
             AND abs(whole.volume - sum(piece.volume)) <= 1e-9 * abs(whole.volume) THEN 'agrees'
            ELSE 'differs' END AS verdict
FROM kept whole
JOIN pairings ON whole."interval" = whole_label
JOIN kept piece ON piece.symbol = whole.symbol AND piece."interval" = piece_label
               AND piece.open_time >= whole.open_time AND piece.open_time < whole.open_time + length
GROUP BY 1, 2, 3, needed, whole.open, whole.high, whole.low, whole.close, whole.volume"""

_DIFFERS = " OR ".join(
    f"candles.{name} IS DISTINCT FROM newest.{name}" for name in VALUE_NAMES
)

RECONCILE_FEED_WITH_TABLE = f"""
WITH {WIRE},
newest AS (
    SELECT * FROM wire
    QUALIFY row_number() OVER (
        PARTITION BY {KEY} ORDER BY request_id DESC, call_no DESC, row_no DESC) = 1)
SELECT {KEY}, CASE WHEN count(candles.open) = 0 THEN 'missing' ELSE 'differs' END AS finding,
       request_id, count(candles.open) AS stored_copies,
       count(candles.open) FILTER ({_DIFFERS}) AS differing_copies
FROM newest LEFT JOIN candles USING ({KEY})
GROUP BY {KEY}, request_id HAVING stored_copies = 0 OR differing_copies > 0"""
