"""DuckDB SQL equivalents of the queries in ``chandlery.plans.series``."""

from chandlery.plans.shared_sql import (
    DEDUPLICATED,
    KEY,
    INTERVAL_LABELS,
    VALUE_NAMES,
    period_index_sql,
    period_start_sql,
)

_SERIES_WINDOW = 'PARTITION BY symbol, "interval" ORDER BY open_time'
_DAY_WINDOW = 'PARTITION BY symbol, "interval", open_time::DATE ORDER BY open_time'

PREVIEW_HEAD = f"""
WITH {DEDUPLICATED}
SELECT {KEY}, open, high, low, close, volume, row_number() OVER ({_SERIES_WINDOW})::INT AS place
FROM kept QUALIFY place <= 5"""


def _resample_sql(
    source_interval: str, source_interval_ms: int, target_intervals: str
) -> str:
    sum_exprs = ", ".join(
        f"CASE WHEN bool_and({name} IS NOT NULL) THEN sum({name}) END"
        f"::{'BIGINT' if name == 'number_of_trades' else 'DOUBLE'} AS {name}"
        for name in VALUE_NAMES[VALUE_NAMES.index("volume") :]
    )
    return f"""
WITH {DEDUPLICATED}, {INTERVAL_LABELS},
placed AS (
    SELECT * RENAME (open_time AS piece_time), {period_index_sql("open_time")} AS period
    FROM (SELECT * REPLACE (unnest({target_intervals}) AS "interval") FROM kept
          WHERE kept."interval" = '{source_interval}')
    JOIN labels USING ("interval")),
bounded AS (SELECT *, {period_start_sql("period")} AS opens, {period_start_sql("period + 1")} AS ends FROM placed)
SELECT opens AS open_time, ends - INTERVAL 1 MILLISECOND AS close_time, symbol, "interval",
       arg_min(open, piece_time) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, piece_time) AS close, {sum_exprs}, count(*) AS pieces,
       count(*) * {source_interval_ms} = epoch_ms(ends) - epoch_ms(opens) AS complete
FROM bounded GROUP BY symbol, "interval", opens, ends"""


RESAMPLE_MINUTES = _resample_sql("1m", 60_000, "['5m', '15m', '1h', '4h']")

RESAMPLE_CALENDAR = _resample_sql("1h", 3_600_000, "['1d', '1w', '1M']")

FILL_GAPS = f"""
WITH {DEDUPLICATED}, {INTERVAL_LABELS},
placed AS (SELECT *, {period_index_sql("open_time")} AS period FROM kept JOIN labels USING ("interval")),
spaced AS (SELECT *, lead(period) OVER ({_SERIES_WINDOW}) AS next_period FROM placed),
vacant AS (
    SELECT *, unnest(range(period + 1, next_period)) AS vacant_period
    FROM spaced WHERE next_period - period - 1 <= 20)
SELECT {KEY}, open, high, low, close, volume, false AS filled FROM kept
UNION ALL
SELECT symbol, "interval", {period_start_sql("vacant_period")}, close, close, close, close, 0, true
FROM vacant"""

PRICE_SPIKES = f"""
WITH {DEDUPLICATED}
SELECT {KEY}, close, median(close) OVER around AS median_close, close / median_close AS ratio
FROM kept WINDOW around AS ({_SERIES_WINDOW} ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY count(*) OVER around >= 5 AND median_close > 0 AND (ratio > 1.2 OR ratio < 0.8)"""

IDLE_RUNS = f"""
WITH {DEDUPLICATED},
marked AS (
    SELECT *, count(*) FILTER (volume != 0) OVER in_series AS traded_so_far,
           lead(open_time) OVER in_series IS NULL AS is_last
    FROM kept WINDOW in_series AS ({_SERIES_WINDOW}))
SELECT symbol, "interval", min(open_time) AS run_start, arg_max(close_time, open_time) AS run_end,
       count(*) AS candle_count, bool_or(is_last) AS ongoing
FROM marked WHERE volume = 0 GROUP BY symbol, "interval", traded_so_far HAVING count(*) >= 3"""

CLIPPED_RETURN_LIMITS = f"""
WITH RECURSIVE {DEDUPLICATED},
log_returns AS (
    SELECT symbol, "interval", ln(close / lag(close) OVER ({_SERIES_WINDOW})) AS value
    FROM kept WHERE close > 0 AND volume > 0 QUALIFY value IS NOT NULL),
clipping AS (
    SELECT symbol, "interval", count(*) AS total, 0 AS steps, list(value) AS remaining
    FROM log_returns GROUP BY symbol, "interval" HAVING count(*) >= 20
    UNION ALL
    SELECT symbol, "interval", total, steps + 1,
           list_filter(remaining, lambda value: abs(value - mean) <= 3.5 * deviation) AS inside
    FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_samp(remaining) AS deviation
          FROM clipping WHERE list_min(remaining) < list_max(remaining))
    WHERE len(inside) < len(remaining))
SELECT symbol, "interval", len(remaining) AS kept, total - len(remaining) AS removed,
       steps AS rounds, list_avg(remaining) - 3.5 * list_stddev_samp(remaining) AS lower_limit,
       list_avg(remaining) + 3.5 * list_stddev_samp(remaining) AS upper_limit
FROM clipping QUALIFY steps = max(steps) OVER (PARTITION BY symbol, "interval")"""

ROLLING_INDICATORS = f"""
WITH {DEDUPLICATED},
windowed AS (
    SELECT {KEY}, ln(close / lag(close) OVER ({_SERIES_WINDOW})) AS log_return,
           CASE WHEN count(*) OVER last_20 = 20 THEN {{
               mean_20: avg(close) OVER last_20,
               upper_band: avg(close) OVER last_20 + 2 * stddev_pop(close) OVER last_20,
               lower_band: avg(close) OVER last_20 - 2 * stddev_pop(close) OVER last_20,
               high_20: max(high) OVER last_20, low_20: min(low) OVER last_20}} END AS indicators
    FROM kept WHERE close > 0 WINDOW last_20 AS ({_SERIES_WINDOW} ROWS 19 PRECEDING))
SELECT {KEY}, log_return, unnest(indicators) FROM windowed"""

SMOOTHED_INDICATORS = f"""
WITH RECURSIVE {DEDUPLICATED},
moves AS MATERIALIZED (
    SELECT {KEY}, close, row_number() OVER in_series AS place,
           lag(close) OVER in_series AS previous,
           greatest(close - previous, 0) AS up, greatest(previous - close, 0) AS down,
           greatest(high - low, abs(high - previous), abs(low - previous)) AS span
    FROM kept WINDOW in_series AS ({_SERIES_WINDOW})),
smoothed AS (
    SELECT {KEY}, place, close AS ema_12, close AS ema_26,
           NULL::DOUBLE AS gain, NULL::DOUBLE AS loss, NULL::DOUBLE AS atr_14
    FROM moves WHERE place = 1
    UNION ALL
    SELECT moves.symbol, moves."interval", moves.open_time, moves.place,
           ema_12 + 2 / 13 * (close - ema_12), ema_26 + 2 / 27 * (close - ema_26),
           coalesce(gain + (up - gain) / 14, up), coalesce(loss + (down - loss) / 14, down),
           coalesce(atr_14 + (span - atr_14) / 14, span)
    FROM smoothed JOIN moves ON moves.symbol = smoothed.symbol
     AND moves."interval" = smoothed."interval" AND moves.place = smoothed.place + 1)
SELECT {KEY}, ema_12, ema_26,
       CASE WHEN gain + loss < 1e-100 THEN 50 ELSE 100 * gain / (gain + loss) END AS rsi_14, atr_14
FROM smoothed"""

TRAILING_DAY_TICKER = f"""
WITH {DEDUPLICATED}
SELECT {KEY}, count(*) OVER last_day AS candles_24h, max(high) OVER last_day AS high_24h,
       min(low) OVER last_day AS low_24h, sum(volume) OVER last_day AS volume_24h,
       CASE WHEN first_value(open) OVER last_day > 0
            THEN close / first_value(open) OVER last_day END AS growth_24h
FROM kept
WINDOW last_day AS (PARTITION BY symbol, "interval" ORDER BY epoch_us(open_time)
                    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)"""

SESSION_VWAP = f"""
WITH {DEDUPLICATED}
SELECT {KEY}, coalesce(sum(volume) FILTER (volume > 0) OVER today, 0) AS session_volume,
       sum(quote_asset_volume) FILTER (volume > 0) OVER today
           / sum(volume) FILTER (volume > 0 AND quote_asset_volume IS NOT NULL) OVER today AS vwap,
       sum(taker_buy_base_volume) FILTER (volume > 0) OVER today
           / sum(volume) FILTER (volume > 0 AND taker_buy_base_volume IS NOT NULL) OVER today
           AS buy_share
FROM kept WINDOW today AS ({_DAY_WINDOW})"""

DAILY_VOLATILITY = f"""
WITH {DEDUPLICATED},
priced AS (
    SELECT *, ln(close / lag(close) OVER ({_DAY_WINDOW})) AS log_return
    FROM kept WHERE high > 0 AND low > 0 AND close > 0)
SELECT symbol, "interval", open_time::DATE AS open_date, count(*) AS candle_count,
       sqrt(sum(log_return ** 2)) AS realized,
       sqrt(sum(ln(high / low) ** 2) / (4 * ln(2))) AS range_based
FROM priced GROUP BY ALL"""

MAX_DRAWDOWN = f"""
WITH {DEDUPLICATED},
priced AS (SELECT {KEY}, close, max(close) OVER ({_SERIES_WINDOW}) AS peak FROM kept WHERE close > 0),
troughs AS (
    SELECT symbol, "interval", 1 - close / peak AS drawdown,
           CASE WHEN close < peak THEN peak END AS top,
           CASE WHEN close < peak THEN open_time END AS trough_time
    FROM priced
    QUALIFY row_number() OVER (
        PARTITION BY symbol, "interval" ORDER BY close / peak, open_time) = 1)
SELECT symbol, "interval", drawdown, min(open_time) FILTER (close = top) AS peak_time, trough_time,
       min(open_time) FILTER (open_time > trough_time AND close >= top) AS recovered_time
FROM troughs JOIN priced USING (symbol, "interval") GROUP BY ALL"""

ASOF_HOURLY_CONTEXT = f"""
WITH {DEDUPLICATED},
hourly AS (
    SELECT * FROM kept WHERE "interval" = '1h'
    QUALIFY row_number() OVER (PARTITION BY symbol, close_time ORDER BY open_time DESC) = 1)
SELECT fine.symbol, fine."interval", fine.open_time, fine.close, hourly.open_time AS hour_open_time,
       hourly.high AS hour_high, hourly.low AS hour_low, hourly.close AS hour_close,
       epoch_ms(fine.open_time) - epoch_ms(hourly.close_time) AS age_ms
FROM (FROM kept WHERE "interval" IN ('1s', '1m', '3m', '5m', '15m', '30m')) fine
ASOF LEFT JOIN hourly ON fine.symbol = hourly.symbol AND fine.open_time > hourly.close_time"""
