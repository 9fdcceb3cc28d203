"""DuckDB SQL reference queries for ``chandlery.plans.markets``."""

from chandlery.plans.shared_sql import DEDUPLICATED

_HOURLY = f"""{DEDUPLICATED},
hourly AS (SELECT * FROM kept WHERE "interval" = '1h' AND close > 0)"""

DAILY_TOP_MOVERS = f"""
WITH {_HOURLY},
moves AS (
    SELECT open_time::DATE AS open_date, symbol,
           arg_max(close, open_time) / arg_min(open, open_time) AS growth
    FROM hourly WHERE open > 0 GROUP BY ALL)
SELECT open_date, 'gainer' AS side,
       row_number() OVER (PARTITION BY open_date ORDER BY growth DESC, symbol)::INT AS place,
       symbol, growth
FROM moves WHERE growth > 1 QUALIFY place <= 5
UNION ALL
SELECT open_date, 'loser',
       row_number() OVER (PARTITION BY open_date ORDER BY growth, symbol)::INT AS place,
       symbol, growth
FROM moves WHERE growth < 1 QUALIFY place <= 5"""

TURNOVER_ROLLUP = f"""
WITH {DEDUPLICATED},
spans AS (
    SELECT symbol, coalesce(quote_asset, 'UNKNOWN') AS quote_asset, quote_asset_volume,
           number_of_trades,
           unnest([strftime(open_time, '%Y-%m-%d'), strftime(open_time, '%Y-%m'),
                   strftime(open_time, '%Y'), 'all']) AS span
    FROM kept LEFT JOIN markets USING (symbol) WHERE "interval" = '1h')
SELECT quote_asset, span, count(DISTINCT symbol) AS symbols, count(*) AS candle_count,
       sum(quote_asset_volume) AS turnover, sum(number_of_trades)::BIGINT AS trades
FROM spans GROUP BY ALL"""

SETTLEMENT_TURNOVER = f"""
WITH {_HOURLY},
rates AS (
    SELECT base_asset AS asset, close_time AS known_at, close AS rate
    FROM hourly JOIN markets USING (symbol) WHERE quote_asset = 'DOVX'
    QUALIFY row_number() OVER (
        PARTITION BY base_asset, close_time ORDER BY open_time DESC, symbol DESC) = 1),
priced AS (
    SELECT *, quote_asset_volume * CASE WHEN quote_asset = 'DOVX' THEN 1 ELSE rate END AS settled
    FROM (FROM kept LEFT JOIN markets USING (symbol))
    ASOF LEFT JOIN rates ON quote_asset = asset AND close_time >= known_at)
SELECT symbol, "interval", open_time::DATE AS open_date, count(*) AS candle_count,
       count(*) - count(settled) AS unpriced, sum(settled) AS turnover
FROM priced GROUP BY ALL"""

_CONSECUTIVE = f"""{_HOURLY},
consecutive AS (
    SELECT later.symbol, later.open_time, later.close, earlier.close AS earlier_close,
           earlier.quote_asset_volume AS weight
    FROM hourly later JOIN hourly earlier
      ON earlier.symbol = later.symbol AND earlier.open_time = later.open_time - INTERVAL 1 HOUR)"""

MARKET_INDEX = f"""
WITH {_CONSECUTIVE},
steps AS (
    SELECT open_time, count(*) AS members, count(*) FILTER (close > earlier_close) AS advancers,
           sum(weight * close / earlier_close) / sum(weight) AS growth
    FROM consecutive JOIN markets USING (symbol)
    WHERE quote_asset = 'DOVX' AND weight > 0 GROUP BY open_time)
SELECT *, 100 * product(growth) OVER (ORDER BY open_time) AS index_level FROM steps"""

ASSET_CONVERSION_RATES = f"""
WITH RECURSIVE {_HOURLY},
prices AS (
    SELECT open_time::DATE AS open_date, symbol, base_asset, quote_asset,
           arg_max(close, open_time) AS price
    FROM hourly JOIN markets USING (symbol) GROUP BY ALL),
links AS (
    SELECT open_date, symbol, quote_asset AS asset, base_asset AS onward, price AS factor
    FROM prices
    UNION ALL
    SELECT open_date, symbol, base_asset, quote_asset, 1 / price FROM prices),
reached (open_date, asset, hops, via, rate) USING KEY (open_date, asset) AS (
    SELECT DISTINCT open_date, 'DOVX', 0, NULL::VARCHAR, 1::DOUBLE FROM prices
    UNION ALL
    SELECT links.open_date, onward, min(hops) + 1, min(symbol), arg_min(rate * factor, symbol)
    FROM reached JOIN links USING (open_date, asset)
    WHERE NOT EXISTS (FROM recurring.reached seen
                      WHERE seen.open_date = links.open_date AND seen.asset = onward)
    GROUP BY links.open_date, onward)
SELECT * FROM reached WHERE hops > 0"""

CROSS_RATE_DEVIATION = f"""
WITH {DEDUPLICATED},
priced AS (
    SELECT * FROM kept JOIN markets USING (symbol) WHERE close > 0 AND base_asset != quote_asset),
ratios AS (
    SELECT ac.symbol AS direct, ab.symbol AS first_leg, bc.symbol AS second_leg, "interval",
           open_time::DATE AS open_date, ac.close / (ab.close * bc.close) AS ratio
    FROM priced ac JOIN priced ab USING ("interval", open_time)
    JOIN priced bc USING ("interval", open_time)
    WHERE ab.base_asset = ac.base_asset AND ab.quote_asset = bc.base_asset
      AND bc.quote_asset = ac.quote_asset)
SELECT direct, first_leg, second_leg, "interval", open_date, count(*) AS observations,
       min(ratio) AS min_ratio, max(ratio) AS max_ratio, avg(ratio) AS mean_ratio
FROM ratios GROUP BY ALL"""

_CORRELATIONS = f"""{_CONSECUTIVE},
log_returns AS (SELECT symbol, open_time, ln(close / earlier_close) AS value FROM consecutive),
correlations AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_hours,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN corr(a.value, b.value) END AS correlation,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN covar_pop(a.value, b.value) / var_pop(b.value) END AS beta
    FROM log_returns a JOIN log_returns b ON a.open_time = b.open_time AND a.symbol < b.symbol
    GROUP BY a.symbol, b.symbol HAVING count(*) >= 24)"""

RETURN_CORRELATIONS = f"WITH {_CORRELATIONS} SELECT * FROM correlations"

CORRELATED_MARKET_GROUPS = f"""
WITH RECURSIVE {_CORRELATIONS},
links AS (
    SELECT unnest([symbol_a, symbol_b]) AS near, unnest([symbol_b, symbol_a]) AS far
    FROM correlations WHERE correlation >= 0.5),
reaches AS (
    SELECT DISTINCT symbol, symbol AS other FROM log_returns
    UNION
    SELECT symbol, far FROM reaches JOIN links ON other = near)
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size FROM reaches GROUP BY symbol"""
