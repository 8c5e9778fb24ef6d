-- Flagged counter samples and their anomaly time in whole seconds since 1970
-- UTC. A flag counts only when it is exactly '1' after trimming; the time is
-- a year-less header time (month name, day, HH:MM:SS) read in 2024, and rows
-- with an empty, ISO-form or impossible time are left out.
-- Whitespace is Unicode White_Space: tab, line feed, vertical tab, form feed,
-- carriage return, space, U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028,
-- U+2029, U+202F, U+205F and U+3000.
WITH t AS (
    SELECT
        sample_id,
        host,
        regexp_replace(is_anomaly, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS flag,
        regexp_replace(timestamp, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS ts
    FROM counter_samples
),
parts AS (
    SELECT
        sample_id,
        host,
        regexp_extract(
            ts,
            '^(\w{3})[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]+)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]{2}):([0-9]{2}):([0-9]{2})$',
            ['mon', 'd', 'h', 'mi', 's']
        ) AS p
    FROM t
    WHERE flag = '1'
),
fields AS (
    SELECT
        sample_id,
        host,
        -- Month names in calendar order.
        list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(p.mon)) AS mon,
        TRY_CAST(p.d AS INTEGER) AS d,
        TRY_CAST(p.h AS INTEGER) AS h,
        TRY_CAST(p.mi AS INTEGER) AS mi,
        TRY_CAST(p.s AS INTEGER) AS s
    FROM parts
    WHERE p.mon <> ''
)
SELECT
    sample_id,
    host,
    date_diff('second', TIMESTAMP '1970-01-01 00:00:00', make_timestamp(2024, mon, d, h, mi, s)) AS anomaly_epoch
FROM fields
WHERE mon IS NOT NULL
  AND d BETWEEN 1 AND day(last_day(make_date(2024, mon, 1)))
  AND h <= 23 AND mi <= 59 AND s <= 59
