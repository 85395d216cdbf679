-- Hourly mean of each event type per user on a gap-free grid.
WITH g_kept AS (
    SELECT user_id, ts, event_type, value FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
      AND event_type IN ('click', 'view', 'purchase', 'signup', 'error')
), g_cells AS (
    SELECT user_id, b, event_type, avg(m) AS v FROM (
        SELECT user_id, date_trunc('hour', ts) AS b, ts, event_type, avg(value) AS m
        FROM g_kept GROUP BY user_id, date_trunc('hour', ts), ts, event_type)
    GROUP BY user_id, b, event_type
), g_keys AS (
    SELECT user_id, unnest(generate_series(min(b), max(b), INTERVAL 1 HOUR)) AS b FROM g_cells GROUP BY user_id
), g AS (
    SELECT g.user_id, g.b AS ts,
           max(CASE WHEN c.event_type = 'click' THEN c.v END) AS click,
           max(CASE WHEN c.event_type = 'view' THEN c.v END) AS view,
           max(CASE WHEN c.event_type = 'purchase' THEN c.v END) AS purchase,
           max(CASE WHEN c.event_type = 'signup' THEN c.v END) AS signup,
           max(CASE WHEN c.event_type = 'error' THEN c.v END) AS error
    FROM g_keys g LEFT JOIN g_cells c ON c.user_id = g.user_id AND c.b = g.b
    GROUP BY g.user_id, g.b
)
SELECT * FROM g
