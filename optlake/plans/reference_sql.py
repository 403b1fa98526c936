"""Reference SQL, written for DuckDB over the landed tables registered as views under their
table names.  Each statement states independently what a job returns; the tests compare the
Spark jobs with it."""

# Days from a YYYYMMDD integer to another; null unless both are calendar dates.
_DAYS = """date_diff('day',
      CASE WHEN {a} BETWEEN 10000101 AND 99991231 THEN try_strptime(CAST({a} AS VARCHAR), '%Y%m%d')::DATE END,
      CASE WHEN {b} BETWEEN 10000101 AND 99991231 THEN try_strptime(CAST({b} AS VARCHAR), '%Y%m%d')::DATE END)"""

_RATES_CTE = """rates AS (
  SELECT year, month, max(rate) AS rate FROM (
    SELECT DISTINCT TRY_CAST(r.record_calendar_year AS INTEGER) AS year,
           TRY_CAST(r.record_calendar_month AS INTEGER) AS month,
           TRY_CAST(trim(r.avg_interest_rate_amt) AS DOUBLE) AS rate, r.record_date
    FROM (SELECT unnest(json_transform(body,
            '{"data":[{"record_date":"VARCHAR","security_desc":"VARCHAR","avg_interest_rate_amt":"VARCHAR","record_calendar_year":"VARCHAR","record_calendar_month":"VARCHAR"}]}').data) AS r
          FROM rate_pages) p
    WHERE r.security_desc = 'Treasury Bills') x
  WHERE year IS NOT NULL AND month IS NOT NULL
  GROUP BY year, month)"""

CHAIN_QUOTE_SNAPSHOT = f"""
SELECT o.root, o.expiration, o.strike, o."right", o.date, o.ms_of_day, o.bid, o.ask,
       (o.bid + o.ask) / 2 AS mid, abs(o.bid - o.ask) AS spread,
       (u.bid + u.ask) / 2 AS mid_right,
       CAST({_DAYS.format(a='o.date', b='o.expiration')} AS BIGINT) AS days_between
FROM option_quotes o
JOIN stock_quotes u ON u.symbol = o.root AND u.date = o.date AND u.ms_of_day = o.ms_of_day
WHERE o.expiration IS NOT NULL AND o.bid_size > 0 AND o.ask_size > 0
  AND u.bid_size > 0 AND u.ask_size > 0
"""

QUOTE_RISK_FREE_RATE = f"""
WITH {_RATES_CTE}
SELECT q.root, q.expiration, q.strike, q."right", q.date, q.ms_of_day, r.rate / 100 AS risk_free_rate
FROM option_quotes q
LEFT JOIN rates r ON r.year * 12 + r.month - 1 = (q.date // 10000) * 12 + (q.date // 100) % 100 - 1
"""

PRICING_INPUTS = f"""
WITH {_RATES_CTE},
snap AS ({CHAIN_QUOTE_SNAPSHOT}),
rated AS (
  SELECT s.*, r.rate / 100 AS risk_free_rate, s.days_between / 365.0 AS dte
  FROM snap s
  LEFT JOIN rates r ON r.year = s.date // 10000 AND r.month = (s.date // 100) % 100)
SELECT root, expiration, strike AS strike_raw, "right", date, ms_of_day, mid_right AS spot,
       strike / 1000.0 AS strike, dte, ("right" = 'C') AS is_call, risk_free_rate,
       mid_right * exp(risk_free_rate * dte) AS forward, mid * exp(risk_free_rate * dte) AS price
FROM rated
"""

UNDERLYING_CHAIN_ROWS = """
SELECT symbol AS root, 0 AS expiration, CAST(NULL AS BIGINT) AS strike, CAST(NULL AS VARCHAR) AS "right",
       ms_of_day, bid_size, bid, ask_size, ask, date
FROM stock_quotes
"""

STACKED_CHAIN = f"""
SELECT root, expiration, strike, "right", ms_of_day, bid_size, bid, ask_size, ask, date FROM option_quotes
UNION ALL
{UNDERLYING_CHAIN_ROWS}
"""

LABELLED_CHAIN_PARTS = f"""
SELECT CASE WHEN expiration = 0 THEN 'underlying' ELSE 'option' END AS part,
       root, expiration, strike, "right", ms_of_day, date, bid, ask
FROM ({STACKED_CHAIN}) c
WHERE expiration IS NOT NULL
"""

TWO_SIDED_MID_SPREAD = """
SELECT root, expiration, strike, "right", date, ms_of_day, bid, ask,
       (bid + ask) / 2 AS mid, abs(bid - ask) AS spread
FROM option_quotes WHERE bid_size > 0 AND ask_size > 0
"""

QUOTE_DAYS_TO_EXPIRY = f"""
SELECT root, expiration, strike, "right", date, ms_of_day,
       CAST({_DAYS.format(a='date', b='expiration')} AS BIGINT) AS days_between
FROM option_quotes
"""

QUOTES_WITH_UNDERLYING = """
SELECT o.root, o.expiration, o.strike, o."right", o.date, o.ms_of_day, o.bid, o.ask,
       u.bid AS bid_right, u.ask AS ask_right, u.bid_size AS bid_size_right, u.ask_size AS ask_size_right
FROM option_quotes o
JOIN stock_quotes u ON u.symbol = o.root AND u.date = o.date AND u.ms_of_day = o.ms_of_day
WHERE o.expiration IS NOT NULL
"""

EOD_WITH_UNDERLYING_BAR = """
SELECT o.root, o.expiration, o.strike, o."right", o.date, o.close, o.bid, o.ask,
       u.close AS close_right, u.bid AS bid_right, u.ask AS ask_right
FROM option_eod o
JOIN stock_eod u ON u.symbol = o.root AND u.date = o.date
"""

UNDERLYING_DATES = """
SELECT DISTINCT symbol AS root, date FROM stock_quotes WHERE date IS NOT NULL ORDER BY root, date
"""

# The standard eight-holiday trading-day rule on a DATE expression {d}, stated with
# nth-weekday arithmetic and explicit weekend shifts (DuckDB: Sunday = 0).
_TRADING_DAY = """(dayofweek({d}) BETWEEN 1 AND 5 AND NOT (
      (month({d}) = 1 AND day({d}) = 1)
   OR (month({d}) IN (1, 2) AND dayofweek({d}) = 1 AND (day({d}) - 1) // 7 = 2)
   OR (month({d}) = 5 AND dayofweek({d}) = 1 AND day({d}) + 7 > 31)
   OR ({d} = CASE dayofweek(make_date(year({d}), 7, 4)) WHEN 6 THEN make_date(year({d}), 7, 3)
                WHEN 0 THEN make_date(year({d}), 7, 5) ELSE make_date(year({d}), 7, 4) END)
   OR (month({d}) = 9 AND dayofweek({d}) = 1 AND day({d}) <= 7)
   OR (month({d}) = 11 AND dayofweek({d}) = 4 AND (day({d}) - 1) // 7 = 3)
   OR ({d} = CASE dayofweek(make_date(year({d}), 12, 25)) WHEN 6 THEN make_date(year({d}), 12, 24)
                WHEN 0 THEN make_date(year({d}), 12, 26) ELSE make_date(year({d}), 12, 25) END)))"""

_TO_DATE = "CASE WHEN {x} BETWEEN 10000101 AND 99991231 THEN try_strptime(CAST({x} AS VARCHAR), '%Y%m%d')::DATE END"

TRADING_DAYS_OVER_CLOSURE_SPAN = f"""
WITH span AS (SELECT min(closure_date) AS lo, max(closure_date) AS hi FROM market_closures),
days AS (SELECT unnest(generate_series({_TO_DATE.format(x='lo')}, {_TO_DATE.format(x='hi')}, INTERVAL 1 DAY))::DATE AS d FROM span)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS trade_date, year(d) AS year, month(d) AS month
FROM days
WHERE {_TRADING_DAY.format(d='d')}
ORDER BY trade_date
"""

EOD_ON_TRADING_DAYS = f"""
SELECT root, expiration, strike, "right", date, close, TRUE AS is_trading_day
FROM option_eod
WHERE coalesce({_TRADING_DAY.format(d=_TO_DATE.format(x='date'))}, FALSE)
"""

_LABEL = """CASE WHEN dataset IN ('option_eod', 'stock_eod') THEN '1d'
       WHEN dataset = 'earnings' OR interval_ms IS NULL THEN NULL
       WHEN interval_ms = 0 THEN 'tick'
       WHEN interval_ms >= 86400000 THEN CAST(interval_ms // 86400000 AS VARCHAR) || 'd'
       WHEN interval_ms >= 3600000 THEN CAST(interval_ms // 3600000 AS VARCHAR) || 'h'
       WHEN interval_ms >= 60000 THEN CAST(interval_ms // 60000 AS VARCHAR) || 'm'
       ELSE CAST(interval_ms // 1000 AS VARCHAR) || 's' END"""

_EXACT = """CASE WHEN dataset IN ('option_eod', 'stock_eod') THEN TRUE
       WHEN dataset = 'earnings' OR interval_ms IS NULL THEN FALSE
       WHEN interval_ms = 0 THEN TRUE
       WHEN interval_ms >= 86400000 THEN interval_ms % 86400000 = 0
       WHEN interval_ms >= 3600000 THEN interval_ms % 3600000 = 0
       WHEN interval_ms >= 60000 THEN interval_ms % 60000 = 0
       WHEN interval_ms >= 1000 THEN interval_ms % 1000 = 0
       ELSE FALSE END"""

REQUEST_INTERVAL_LABELS = f"""
SELECT request_id, dataset, interval_ms, {_LABEL} AS ivl, {_EXACT} AS exact FROM fetch_requests
"""

_REASON = f"""CASE WHEN dataset IS NULL OR dataset NOT IN ('option_quote', 'option_eod', 'stock_quote', 'stock_eod', 'earnings') THEN 'unknown_dataset'
       WHEN dataset <> 'earnings' AND root IS NULL THEN 'missing_root'
       WHEN start_date > end_date THEN 'reversed_range'
       WHEN dataset IN ('option_quote', 'stock_quote') AND NOT ({_EXACT}) THEN 'inexact_interval'
       END"""

REQUEST_VALIDITY = f"""
SELECT request_id, ({_REASON}) IS NULL AS valid, {_REASON} AS reason FROM fetch_requests
"""

_COVERAGE_CTE = f"""valid AS (
  SELECT request_id, dataset, CASE WHEN dataset <> 'earnings' THEN root END AS root,
         {_LABEL} AS ivl, granularity, start_date, end_date
  FROM fetch_requests WHERE ({_REASON}) IS NULL AND __REQUEST_FILTER__),
days AS (
  SELECT v.*, unnest(generate_series({_TO_DATE.format(x='start_date')}, {_TO_DATE.format(x='end_date')}, INTERVAL 1 DAY))::DATE AS d
  FROM valid v),
legs AS (
  SELECT d1.*, unnest(CASE WHEN dataset IN ('option_quote', 'option_eod') THEN ['stock', 'option']
                           WHEN dataset IN ('stock_quote', 'stock_eod') THEN ['stock'] ELSE ['earnings'] END) AS leg
  FROM days d1 WHERE {_TRADING_DAY.format(d='d')}),
coverage AS (
  SELECT request_id, dataset, root, leg, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS trade_date, ivl,
         year(d) AS year, month(d) AS month, CASE WHEN granularity = 'daily' THEN day(d) END AS day
  FROM legs)"""

_COVERAGE_CTE_ALL = _COVERAGE_CTE.replace("__REQUEST_FILTER__", "TRUE")

REQUEST_COVERAGE = f"""
WITH {_COVERAGE_CTE_ALL}
SELECT * FROM coverage
"""

_STORED_DAYS_CTE_ANY = f"""{_COVERAGE_CTE},
stored AS (
  SELECT DISTINCT CASE WHEN leg = 'stock' AND dataset = 'option_quote' THEN 'stock_quote'
                       WHEN leg = 'stock' AND dataset = 'option_eod' THEN 'stock_eod' ELSE dataset END AS dataset,
         ivl, root, trade_date, year, month, day
  FROM coverage WHERE dataset <> 'earnings')"""
_STORED_DAYS_CTE = _STORED_DAYS_CTE_ANY.replace("__REQUEST_FILTER__", "TRUE")

PARTITIONS_MISSING_FROM_LAKE = f"""
WITH {_STORED_DAYS_CTE},
parts AS (SELECT DISTINCT dataset, ivl, root, year, month, day FROM stored)
SELECT * FROM parts p
WHERE NOT EXISTS (SELECT 1 FROM lake_files l
                  WHERE l.dataset = p.dataset AND l.ivl = p.ivl AND l.root = p.root AND l.year = p.year
                    AND l.month = p.month AND l.day IS NOT DISTINCT FROM p.day)
"""

PARTITION_DAY_COMPLETENESS = f"""
WITH {_STORED_DAYS_CTE},
exp AS (SELECT DISTINCT dataset, ivl, root, year, month, trade_date FROM stored),
flagged AS (
  SELECT e.*, EXISTS (SELECT 1 FROM landing_files f WHERE f.dataset = e.dataset AND f.ivl = e.ivl
                      AND f.symbol = e.root AND f.trade_date = e.trade_date) AS landed
  FROM exp e)
SELECT dataset, ivl, root, year, month, count(*) AS expected_days, count(*) FILTER (WHERE landed) AS landed_days,
       coalesce(list_sort(list(trade_date) FILTER (WHERE NOT landed)), []) AS missing_days,
       count(*) FILTER (WHERE NOT landed) = 0 AS publishable
FROM flagged GROUP BY dataset, ivl, root, year, month
"""

REQUEST_GAP_DAYS = f"""
WITH {_COVERAGE_CTE_ALL},
req AS (SELECT DISTINCT request_id, dataset, root, ivl, trade_date FROM coverage WHERE dataset <> 'earnings')
SELECT request_id, dataset, root, ivl, trade_date,
       trade_date IN (SELECT closure_date FROM market_closures) AS closed_elsewhere
FROM req r
WHERE NOT EXISTS (SELECT 1 FROM landing_files f WHERE f.dataset = r.dataset AND f.ivl = r.ivl
                  AND f.symbol = r.root AND f.trade_date = r.trade_date)
"""

LATE_ROWS_BY_FILE_DAY = """
SELECT root, trade_date, count(*) FILTER (WHERE date <> trade_date) AS late_rows,
       min(date) FILTER (WHERE date <> trade_date) AS earliest_date, count(*) AS total_rows
FROM option_quotes GROUP BY root, trade_date HAVING count(*) FILTER (WHERE date <> trade_date) > 0
"""

QUOTE_QUALITY_COUNTS = """
SELECT root, date, count(*) AS rows,
       count(*) FILTER (WHERE bid > ask) AS crossed,
       count(*) FILTER (WHERE bid = 0) AS zero_bid,
       count(*) FILTER (WHERE coalesce(bid_size, 0) = 0 OR coalesce(ask_size, 0) = 0) AS one_sided,
       count(*) FILTER (WHERE bid IS NULL OR ask IS NULL) AS null_price
FROM option_quotes GROUP BY root, date
"""

UNDERLYING_MATCH_RATES = """
WITH inst AS (SELECT DISTINCT symbol, date, ms_of_day FROM stock_quotes WHERE bid_size > 0 AND ask_size > 0),
o AS (SELECT q.root, q.date, EXISTS (SELECT 1 FROM inst i WHERE i.symbol = q.root AND i.date = q.date
                                     AND i.ms_of_day = q.ms_of_day) AS hit
      FROM option_quotes q WHERE q.expiration IS NOT NULL AND q.bid_size > 0 AND q.ask_size > 0)
SELECT root, date, count(*) AS option_rows, count(*) FILTER (WHERE hit) AS matched_rows,
       count(*) FILTER (WHERE hit) / count(*) AS match_rate
FROM o GROUP BY root, date
"""

DUPLICATE_LANDING_DAYS = """
SELECT dataset, ivl, symbol, trade_date, count(*) AS files,
       first(path ORDER BY modified DESC, path DESC) AS newest_path, max(modified) AS newest_modified
FROM landing_files GROUP BY dataset, ivl, symbol, trade_date HAVING count(*) >= 2
"""

LATEST_QUOTE_PER_HOUR = """
SELECT root, expiration, strike, "right", date, bucket AS ms_of_day, bid_size, bid, ask_size, ask
FROM (
  SELECT *, CASE WHEN ms_of_day % 3600000 = 0 THEN ms_of_day ELSE (ms_of_day // 3600000 + 1) * 3600000 END AS bucket
  FROM option_quotes) q
QUALIFY row_number() OVER (PARTITION BY root, expiration, strike, "right", date, bucket
                           ORDER BY ms_of_day DESC, bid DESC NULLS LAST, ask DESC NULLS LAST,
                                    bid_size DESC NULLS LAST, ask_size DESC NULLS LAST) = 1
"""


_LAKE_PARTS = "trade_date // 10000 AS year, (trade_date // 100) % 100 AS month"

INGESTED_OPTION_QUOTES = f"""
SELECT *, {_LAKE_PARTS} FROM option_quotes WHERE root IS NOT NULL AND trade_date IS NOT NULL
"""

INGESTED_OPTION_EOD = f"""
SELECT *, {_LAKE_PARTS} FROM option_eod WHERE root IS NOT NULL AND trade_date IS NOT NULL
"""

INGESTED_STOCK_QUOTES = f"""
SELECT symbol AS root, * EXCLUDE (symbol), {_LAKE_PARTS} FROM stock_quotes WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
"""

INGESTED_STOCK_EOD = f"""
SELECT symbol AS root, * EXCLUDE (symbol), {_LAKE_PARTS} FROM stock_eod WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
"""

OPTION_QUOTE_PARTITION_LAYOUT = f"""
SELECT ivl, root, year, month, count(*) AS rows, count(DISTINCT trade_date) AS days,
       min(trade_date) AS first_day, max(trade_date) AS last_day
FROM ({INGESTED_OPTION_QUOTES}) q GROUP BY ivl, root, year, month
"""

EOD_BY_QUOTE_MONTH = """
SELECT root, expiration, strike, "right", date, close, volume, ivl, date // 10000 AS year,
       (date // 100) % 100 AS month, CAST(NULL AS INTEGER) AS day
FROM option_eod WHERE root IS NOT NULL
"""

_LANDED_KEYS = """landed AS (
  SELECT 'option_quote' AS dataset, ivl, root, trade_date FROM option_quotes WHERE root IS NOT NULL
  UNION ALL SELECT 'option_eod', ivl, root, trade_date FROM option_eod WHERE root IS NOT NULL
  UNION ALL SELECT 'stock_quote', ivl, symbol, trade_date FROM stock_quotes WHERE symbol IS NOT NULL
  UNION ALL SELECT 'stock_eod', ivl, symbol, trade_date FROM stock_eod WHERE symbol IS NOT NULL)"""

_LOADED = """SELECT p.dataset, p.ivl, p.root, p.year, p.month, p.day, count(*) AS rows_written
FROM parts p JOIN landed l ON l.dataset = p.dataset AND l.ivl = p.ivl AND l.root = p.root
  AND l.trade_date // 10000 = p.year AND (l.trade_date // 100) % 100 = p.month
  AND (p.day IS NULL OR l.trade_date % 100 = p.day)
GROUP BY p.dataset, p.ivl, p.root, p.year, p.month, p.day"""

INCREMENTAL_LOAD_COUNTS = f"""
WITH {_STORED_DAYS_CTE_ANY.replace("__REQUEST_FILTER__", "NOT force_refresh")},
{_LANDED_KEYS},
parts AS (
  SELECT DISTINCT dataset, ivl, root, year, month, day FROM stored s
  WHERE NOT EXISTS (SELECT 1 FROM lake_files l WHERE l.dataset = s.dataset AND l.ivl = s.ivl AND l.root = s.root
                    AND l.year = s.year AND l.month = s.month AND l.day IS NOT DISTINCT FROM s.day))
{_LOADED}
"""

REFRESH_LOAD_COUNTS = f"""
WITH {_STORED_DAYS_CTE_ANY.replace("__REQUEST_FILTER__", "force_refresh")},
{_LANDED_KEYS},
parts AS (SELECT DISTINCT dataset, ivl, root, year, month, day FROM stored)
{_LOADED}
"""

MONTHLY_BILL_RATES_TEXT = """
SELECT r.record_calendar_year AS year, r.record_calendar_month AS month,
       max(TRY_CAST(trim(r.avg_interest_rate_amt) AS DOUBLE)) AS rate
FROM (SELECT unnest(json_transform(body,
        '{"data":[{"security_desc":"VARCHAR","avg_interest_rate_amt":"VARCHAR","record_calendar_year":"VARCHAR","record_calendar_month":"VARCHAR"}]}').data) AS r
      FROM rate_pages) p
WHERE r.security_desc = 'Treasury Bills'
GROUP BY 1, 2
"""


_QUOTE_TEXT = """CAST(ms_of_day AS BIGINT) AS ms_of_day, CAST(bid_size AS INTEGER) AS bid_size,
       CAST(bid_exchange AS SMALLINT) AS bid_exchange, CAST(bid AS DOUBLE) AS bid,
       CAST(bid_condition AS SMALLINT) AS bid_condition, CAST(ask_size AS INTEGER) AS ask_size,
       CAST(ask_exchange AS SMALLINT) AS ask_exchange, CAST(ask AS DOUBLE) AS ask,
       CAST(ask_condition AS SMALLINT) AS ask_condition, CAST(date AS INTEGER) AS date"""

_EOD_TEXT = """CAST(ms_of_day AS BIGINT) AS ms_of_day, CAST(ms_of_day_2 AS BIGINT) AS ms_of_day_2,
       CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low,
       CAST(close AS DOUBLE) AS close, CAST(volume AS BIGINT) AS volume, CAST(count AS BIGINT) AS count,
       CAST(bid_size AS INTEGER) AS bid_size, CAST(bid_exchange AS SMALLINT) AS bid_exchange,
       CAST(bid AS DOUBLE) AS bid, CAST(bid_condition AS SMALLINT) AS bid_condition,
       CAST(ask_size AS INTEGER) AS ask_size, CAST(ask_exchange AS SMALLINT) AS ask_exchange,
       CAST(ask AS DOUBLE) AS ask, CAST(ask_condition AS SMALLINT) AS ask_condition,
       CAST(date AS INTEGER) AS date"""

_CONTRACT_TEXT = """CAST(root AS VARCHAR) AS root, CAST(expiration AS INTEGER) AS expiration,
       CAST(strike AS BIGINT) AS strike, CAST("right" AS VARCHAR) AS "right"
"""

TYPED_OPTION_QUOTES = f"""
SELECT {_CONTRACT_TEXT}, {_QUOTE_TEXT} FROM option_quotes
"""

TYPED_OPTION_EOD = f"""
SELECT {_CONTRACT_TEXT}, {_EOD_TEXT} FROM option_eod
"""

TYPED_STOCK_QUOTES = f"""
SELECT CAST(symbol AS VARCHAR) AS root, {_QUOTE_TEXT} FROM stock_quotes
"""

TYPED_STOCK_EOD = f"""
SELECT CAST(symbol AS VARCHAR) AS root, {_EOD_TEXT} FROM stock_eod
"""

MONTHLY_BILL_RATES = """
SELECT CAST(r.record_calendar_year AS INTEGER) AS year, CAST(r.record_calendar_month AS INTEGER) AS month,
       max(TRY_CAST(trim(r.avg_interest_rate_amt) AS DOUBLE)) AS rate
FROM (SELECT unnest(json_transform(body,
        '{"data":[{"security_desc":"VARCHAR","avg_interest_rate_amt":"VARCHAR","record_calendar_year":"VARCHAR","record_calendar_month":"VARCHAR"}]}').data) AS r
      FROM rate_pages) p
WHERE r.security_desc = 'Treasury Bills'
GROUP BY 1, 2
"""

_TWO_SIDED_PRICED = "{t}.bid_size > 0 AND {t}.ask_size > 0 AND {t}.bid IS NOT NULL AND {t}.ask IS NOT NULL"

ENRICHED_CHAIN_INPUTS = f"""
WITH {_RATES_CTE}
SELECT o.root, o.expiration, o.strike, o."right", o.date, o.ms_of_day, o.bid, o.ask,
       (o.bid + o.ask) / 2 AS mid, abs(o.bid - o.ask) AS spread, (u.bid + u.ask) / 2 AS mid_right,
       CAST({_DAYS.format(a='o.date', b='o.expiration')} AS BIGINT) AS days_between,
       r.rate / 100 AS risk_free_rate
FROM option_quotes o
JOIN stock_quotes u ON u.symbol = o.root AND u.date = o.date AND u.ms_of_day = o.ms_of_day
LEFT JOIN rates r ON r.year = o.date // 10000 AND r.month = (o.date // 100) % 100
WHERE o.expiration IS NOT NULL AND o.strike IS NOT NULL AND o."right" IS NOT NULL
  AND {_TWO_SIDED_PRICED.format(t='o')} AND {_TWO_SIDED_PRICED.format(t='u')}
"""

ENRICHED_EOD_CHAIN_INPUTS = f"""
WITH {_RATES_CTE}
SELECT o.root, o.expiration, o.strike, o."right", o.date, o.close, o.volume,
       (o.bid + o.ask) / 2 AS mid, abs(o.bid - o.ask) AS spread, (u.bid + u.ask) / 2 AS mid_right,
       CAST({_DAYS.format(a='o.date', b='o.expiration')} AS BIGINT) AS days_between,
       r.rate / 100 AS risk_free_rate
FROM option_eod o
JOIN stock_eod u ON u.symbol = o.root AND u.date = o.date
LEFT JOIN rates r ON r.year = o.date // 10000 AND r.month = (o.date // 100) % 100
WHERE o.expiration IS NOT NULL AND o.strike IS NOT NULL AND o."right" IS NOT NULL
  AND {_TWO_SIDED_PRICED.format(t='o')} AND {_TWO_SIDED_PRICED.format(t='u')}
"""

PUT_CALL_PARITY_GAPS = f"""
WITH pairs AS (
  SELECT root, expiration, strike, date, ms_of_day,
         avg(CASE WHEN "right" = 'C' THEN mid END) AS call_mid,
         avg(CASE WHEN "right" = 'P' THEN mid END) AS put_mid,
         avg(CASE WHEN "right" = 'C' THEN spread END) AS call_spread,
         avg(CASE WHEN "right" = 'P' THEN spread END) AS put_spread,
         avg(mid_right) AS spot, any_value(risk_free_rate) AS risk_free_rate,
         any_value(days_between) AS days_between
  FROM ({ENRICHED_CHAIN_INPUTS}) e
  WHERE risk_free_rate IS NOT NULL AND days_between >= 0 AND "right" IN ('C', 'P')
  GROUP BY root, expiration, strike, date, ms_of_day)
SELECT root, expiration, strike, date, ms_of_day, call_mid, put_mid, spot, risk_free_rate, days_between,
       (call_mid - put_mid) - (spot - strike / 1000.0 * exp(-risk_free_rate * days_between / 365.0)) AS parity_gap,
       (call_spread + put_spread) / 2 AS tolerance,
       abs((call_mid - put_mid) - (spot - strike / 1000.0 * exp(-risk_free_rate * days_between / 365.0)))
         > (call_spread + put_spread) / 2 AS violation
FROM pairs
WHERE call_mid IS NOT NULL AND put_mid IS NOT NULL
"""

_HOUR_BUCKET = "CASE WHEN ms_of_day % 3600000 = 0 THEN ms_of_day ELSE (ms_of_day // 3600000 + 1) * 3600000 END"
_LATEST_FIRST = "ms_of_day DESC, bid DESC NULLS LAST, ask DESC NULLS LAST, bid_size DESC NULLS LAST, ask_size DESC NULLS LAST"

SAMPLED_CHAIN_INPUTS = f"""
WITH {_RATES_CTE},
o AS ({LATEST_QUOTE_PER_HOUR}),
u AS (
  SELECT symbol, date, bucket AS ms_of_day, bid_size, bid, ask_size, ask
  FROM (SELECT *, {_HOUR_BUCKET} AS bucket FROM stock_quotes) q
  QUALIFY row_number() OVER (PARTITION BY symbol, date, bucket ORDER BY {_LATEST_FIRST}) = 1)
SELECT o.root, o.expiration, o.strike, o."right", o.date, o.ms_of_day,
       (o.bid + o.ask) / 2 AS mid, abs(o.bid - o.ask) AS spread, (u.bid + u.ask) / 2 AS mid_right,
       CAST({_DAYS.format(a='o.date', b='o.expiration')} AS BIGINT) AS days_between,
       r.rate / 100 AS risk_free_rate
FROM o
JOIN u ON u.symbol = o.root AND u.date = o.date AND u.ms_of_day = o.ms_of_day
LEFT JOIN rates r ON r.year = o.date // 10000 AND r.month = (o.date // 100) % 100
WHERE o.expiration IS NOT NULL AND o.strike IS NOT NULL AND o."right" IS NOT NULL
  AND {_TWO_SIDED_PRICED.format(t='o')} AND {_TWO_SIDED_PRICED.format(t='u')}
"""

OPTION_QUOTES_WITH_LATEST_UNDERLYING = """
WITH latest AS (
  SELECT symbol, date, ms_of_day AS ms, max({'mid': (bid + ask) / 2, 'bid': bid, 'ask': ask}) AS quote
  FROM stock_quotes WHERE bid_size > 0 AND ask_size > 0 AND bid IS NOT NULL AND ask IS NOT NULL
  GROUP BY ALL)
SELECT o.root, o.expiration, o.strike, o."right", o.date, o.ms_of_day, o.bid, o.ask,
       q.quote.bid AS bid_right, q.quote.ask AS ask_right, o.ms_of_day - q.ms AS age_ms
FROM option_quotes o
ASOF LEFT JOIN latest q ON q.symbol = o.root AND q.date = o.date AND q.ms <= o.ms_of_day
WHERE o.expiration IS NOT NULL
"""

PARITY_FORWARDS = """
WITH mids AS (
  SELECT root, date, expiration, strike, "right", max((bid + ask) / 2) AS mid FROM option_eod
  WHERE bid_size > 0 AND ask_size > 0 AND bid IS NOT NULL AND ask IS NOT NULL AND strike IS NOT NULL AND expiration > date
  GROUP BY ALL),
points AS (
  SELECT c.root, c.date, c.expiration, c.strike / 1000.0::DOUBLE AS k, c.mid - p.mid AS y
  FROM mids c JOIN mids p USING (root, date, expiration, strike) WHERE c."right" = 'C' AND p."right" = 'P'),
factors AS (
  SELECT a.root, a.date, a.expiration, -median((b.y - a.y) / (b.k - a.k)) AS discount_factor
  FROM points a JOIN points b USING (root, date, expiration) WHERE a.k < b.k GROUP BY ALL)
SELECT p.root, p.date, p.expiration, count(*) AS pairs, any_value(f.discount_factor) AS discount_factor,
       median(CASE WHEN f.discount_factor > 0 THEN p.k + p.y / f.discount_factor END) AS forward
FROM points p LEFT JOIN factors f USING (root, date, expiration)
GROUP BY p.root, p.date, p.expiration
"""

NEWEST_TRADE_FILES = """
WITH files AS (SELECT root, trade_date, file, max(modified) AS written FROM option_trades GROUP BY ALL),
newest AS (
  SELECT *, row_number() OVER (PARTITION BY root, trade_date ORDER BY written DESC, file DESC) AS place FROM files)
SELECT t.* FROM option_trades t JOIN newest n USING (root, trade_date, file) WHERE n.place = 1
"""

HOURLY_QUOTE_OUTAGES = """
WITH quotes AS (
  SELECT 'option_quote' AS dataset, root AS symbol, date, ms_of_day AS ms FROM option_quotes
  UNION SELECT 'stock_quote', symbol, date, ms_of_day FROM stock_quotes),
times AS (
  SELECT * FROM quotes WHERE ms BETWEEN 34200000 AND 57600000
  UNION SELECT f.dataset, q.symbol, q.date, e.ms FROM quotes q, (VALUES ('option_quote'), ('stock_quote')) f(dataset),
               (VALUES (34200000), (57600000)) e(ms)),
gaps AS (SELECT *, lead(ms) OVER (PARTITION BY dataset, symbol, date ORDER BY ms) AS end_ms FROM times)
SELECT g.dataset, g.symbol, g.date, g.ms AS start_ms, g.end_ms, count(o.ms) AS other_times
FROM gaps g LEFT JOIN quotes o
  ON o.symbol = g.symbol AND o.date = g.date AND o.dataset != g.dataset AND o.ms > g.ms AND o.ms < g.end_ms
WHERE g.end_ms - g.ms > 3600000
GROUP BY ALL
"""

_BARS = """
bars AS (
  SELECT symbol, date, open, high, low, close FROM stock_eod WHERE open > 0 AND high > 0 AND low > 0 AND close > 0
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY close DESC, open DESC, high DESC, low DESC) = 1)
"""

REALIZED_VOLATILITY_21_BARS = f"""
WITH {_BARS},
moves AS (
  SELECT symbol, date, row_number() OVER w AS place, ln(open / lag(close) OVER w) AS o, ln(close / open) AS c,
         ln(high / open) * ln(high / close) + ln(low / open) * ln(low / close) AS r
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date)),
sums AS (
  SELECT a.symbol, a.date, count(b.o) AS n, var_samp(b.o) AS vo, var_samp(b.c) AS vc, avg(b.r) AS r, 0.34 / (1.34 + 22 / 20) AS k
  FROM moves a JOIN moves b ON a.symbol = b.symbol AND b.place BETWEEN a.place - 20 AND a.place GROUP BY ALL)
SELECT symbol, date, CASE WHEN n = 21 AND vo + k * vc + (1 - k) * r >= 0
                          THEN sqrt(252 * (vo + k * vc + (1 - k) * r)) END AS realized_volatility
FROM sums
"""

BARS_WITHOUT_DIVIDENDS = f"""
WITH {_BARS},
paid AS (SELECT root, ex_date, sum(amount) AS amount FROM (SELECT DISTINCT root, ex_date, amount FROM dividends) GROUP BY ALL),
placed AS (
  SELECT p.*, (SELECT arg_max(close, date) FROM bars b WHERE b.symbol = p.root AND b.date < p.ex_date) AS before FROM paid p
  WHERE EXISTS (SELECT 1 FROM bars b WHERE b.symbol = p.root AND b.date >= p.ex_date)),
factors AS (
  SELECT b.symbol, b.date, coalesce(product(1 - p.amount / p.before), 1) AS factor
  FROM bars b LEFT JOIN placed p ON p.root = b.symbol AND p.ex_date > b.date AND p.amount > 0 AND p.amount < p.before GROUP BY ALL)
SELECT symbol, date, factor, open * factor AS open, high * factor AS high, low * factor AS low, close * factor AS close
FROM bars JOIN factors USING (symbol, date)
"""

_TRADES = f"""
messages AS ({NEWEST_TRADE_FILES}),
trades AS (
  SELECT DISTINCT * FROM messages
  WHERE cancel_of IS NULL AND price > 0 AND size > 0 AND expiration IS NOT NULL AND strike IS NOT NULL AND "right" IS NOT NULL
    AND trade_id NOT IN (SELECT cancel_of FROM messages WHERE cancel_of IS NOT NULL))
"""

EOD_REPORTS_FROM_TRADES = f"""
WITH {_TRADES},
days AS (
  SELECT root, expiration, strike, "right", date FROM trades UNION SELECT root, expiration, strike, "right", date FROM option_quotes),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY root, expiration, strike, "right", date ORDER BY ms_of_day, trade_id, price) AS place
  FROM trades),
traded AS (
  SELECT root, expiration, strike, "right", date, arg_min(price, place) AS open, max(price) AS high, min(price) AS low,
         arg_max(price, place) AS close, sum(size) AS volume, count(*) AS count FROM placed GROUP BY ALL),
quoted AS (
  SELECT root, expiration, strike, "right", date, bid, ask FROM option_quotes WHERE bid IS NOT NULL AND ask IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY root, expiration, strike, "right", date ORDER BY ms_of_day DESC, bid DESC, ask DESC) = 1)
SELECT d.*, coalesce(open, 0) AS open, coalesce(high, 0) AS high, coalesce(low, 0) AS low, coalesce(close, 0) AS close,
       coalesce(volume, 0)::BIGINT AS volume, coalesce(count, 0) AS count, bid, ask
FROM days d LEFT JOIN traded USING (root, expiration, strike, "right", date)
LEFT JOIN quoted USING (root, expiration, strike, "right", date)
WHERE d.expiration IS NOT NULL AND d.strike IS NOT NULL AND d."right" IS NOT NULL
"""

SIGNED_OPTION_VOLUME = f"""
WITH {_TRADES},
mids AS (
  SELECT root, expiration, strike, "right", date, ms_of_day, max((bid + ask) / 2) AS mid FROM option_quotes
  WHERE bid_size > 0 AND ask_size > 0 AND bid IS NOT NULL AND ask IS NOT NULL GROUP BY ALL),
signed AS (
  SELECT t.root, t.date, t."right", t.price, t.size, CASE WHEN abs(t.price - m.mid) > 0.0001 THEN sign(t.price - m.mid) ELSE 0 END AS side
  FROM trades t ASOF LEFT JOIN mids m ON t.root = m.root AND t.expiration = m.expiration AND t.strike = m.strike
    AND t."right" = m."right" AND t.date = m.date AND t.ms_of_day >= m.ms_of_day)
SELECT root, date, "right", count(*) AS trades, coalesce(sum(size) FILTER (side = 1), 0)::BIGINT AS buy_volume,
       coalesce(sum(size) FILTER (side = -1), 0)::BIGINT AS sell_volume,
       coalesce(sum(size) FILTER (side = 0), 0)::BIGINT AS unsigned_volume, sum(side * price * size) AS net_premium
FROM signed GROUP BY ALL
"""

# Over a table eod_greeks_history that holds the result of the job of that name.
VOLATILITY_IN_ITS_PAST_YEAR = """
WITH solved AS (SELECT *, abs(strike / 1000 - mid_right) AS distance FROM eod_greeks_history WHERE implied_volatility > 0),
atm AS (
  SELECT root, date, expiration, strike, strptime(date::VARCHAR, '%Y%m%d')::DATE AS d FROM solved
  QUALIFY row_number() OVER (PARTITION BY root, date ORDER BY abs(days_between - 30), expiration, distance, strike) = 1),
sides AS (
  SELECT root, date, expiration, strike, d, "right", max(implied_volatility) AS iv
  FROM atm JOIN solved USING (root, date, expiration, strike) GROUP BY ALL),
daily AS (SELECT root, date, expiration, strike, d, avg(iv) AS iv FROM sides GROUP BY ALL),
placed AS (
  SELECT a.root, a.date, a.expiration, a.strike, a.iv, count(b.iv) AS past_days, avg((b.iv < a.iv)::INT) AS percentile,
         least(a.iv, min(b.iv)) AS low, greatest(a.iv, max(b.iv)) AS high
  FROM daily a LEFT JOIN daily b ON a.root = b.root AND b.d < a.d AND b.d >= a.d - 365
  GROUP BY a.root, a.date, a.expiration, a.strike, a.iv)
SELECT root, date, expiration, strike, iv, past_days, percentile,
       CASE WHEN past_days > 0 THEN (iv - low) / nullif(high - low, 0) END AS iv_rank
FROM placed
"""

MONTHS_MERGED_FROM_DAYS = """
WITH landed AS (
  SELECT 'option_quote' AS dataset, ivl, root, trade_date FROM option_quotes
  UNION ALL SELECT 'option_eod', ivl, root, trade_date FROM option_eod
  UNION ALL SELECT 'stock_quote', ivl, symbol, trade_date FROM stock_quotes
  UNION ALL SELECT 'stock_eod', ivl, symbol, trade_date FROM stock_eod),
held AS (SELECT DISTINCT dataset, ivl, root, year, month, day FROM lake_files WHERE day IS NOT NULL),
months AS (SELECT dataset, ivl, root, year, month, count(*) AS days_held FROM held GROUP BY ALL)
SELECT m.*, count(DISTINCT l.trade_date) FILTER (h.day IS NULL) AS days_added, count(*) AS rows_written
FROM months m JOIN landed l ON l.dataset = m.dataset AND l.ivl = m.ivl AND l.root = m.root AND l.trade_date // 100 = m.year * 100 + m.month
LEFT JOIN held h ON h.dataset = m.dataset AND h.ivl = m.ivl AND h.root = m.root AND h.year = m.year AND h.month = m.month
  AND h.day = l.trade_date % 100
GROUP BY ALL
"""
