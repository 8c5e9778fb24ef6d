-- Severity score of every collector event's level: INFO 1, WARN 2, ERROR 3,
-- CRITICAL 4 after upper-casing; null, empty and any other level score 1.
SELECT
    event_id,
    log_level,
    CAST(CASE upper(log_level)
        WHEN 'INFO' THEN 1.0
        WHEN 'WARN' THEN 2.0
        WHEN 'ERROR' THEN 3.0
        WHEN 'CRITICAL' THEN 4.0
        ELSE 1.0
    END AS DOUBLE) AS severity_score
FROM collector_events
