-- High-activity customers first ordering after 1995-03-01.
WITH s1_kept AS (
    SELECT user_id, ts, event_type, value FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
      AND event_type IN ('click', 'view', 'refund') AND user_id IN (SELECT c_custkey FROM customer)
), s1_cells AS (
    SELECT user_id, b, event_type, avg(m) AS v FROM (
        SELECT user_id, date_trunc('hour', ts) AS b, ts, event_type, avg(value) AS m
        FROM s1_kept GROUP BY user_id, date_trunc('hour', ts), ts, event_type)
    GROUP BY user_id, b, event_type
), s1_keys AS (
    SELECT user_id, unnest(generate_series(min(b), max(b), INTERVAL 1 HOUR)) AS b FROM s1_cells GROUP BY user_id
), s1 AS (
    SELECT g.user_id, g.b AS ts,
           max(CASE WHEN c.event_type = 'click' THEN c.v END) AS click,
           max(CASE WHEN c.event_type = 'view' THEN c.v END) AS view,
           max(CASE WHEN c.event_type = 'refund' THEN c.v END) AS refund
    FROM s1_keys g LEFT JOIN s1_cells c ON c.user_id = g.user_id AND c.b = g.b
    GROUP BY g.user_id, g.b
),
s2_kept AS (
    SELECT user_id, ts, event_type, value FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
      AND event_type IN ('purchase') AND user_id IN (SELECT c_custkey FROM customer)
), s2_cells AS (
    SELECT user_id, b, event_type, avg(m) AS v FROM (
        SELECT user_id, date_trunc('hour', ts) AS b, ts, event_type, avg(value) AS m
        FROM s2_kept GROUP BY user_id, date_trunc('hour', ts), ts, event_type)
    GROUP BY user_id, b, event_type
), s2_keys AS (
    SELECT user_id, unnest(generate_series(min(b), max(b), INTERVAL 1 HOUR)) AS b FROM s2_cells GROUP BY user_id
), s2 AS (
    SELECT g.user_id, g.b AS ts,
           max(CASE WHEN c.event_type = 'purchase' THEN c.v END) AS purchase
    FROM s2_keys g LEFT JOIN s2_cells c ON c.user_id = g.user_id AND c.b = g.b
    GROUP BY g.user_id, g.b
),
s3_kept AS (
    SELECT user_id, ts, event_type, value FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
      AND event_type IN ('signup') AND user_id IN (SELECT c_custkey FROM customer)
), s3_cells AS (
    SELECT user_id, b, event_type, avg(m) AS v FROM (
        SELECT user_id, date_trunc('hour', ts) AS b, ts, event_type, avg(value) AS m
        FROM s3_kept GROUP BY user_id, date_trunc('hour', ts), ts, event_type)
    GROUP BY user_id, b, event_type
), s3_keys AS (
    SELECT user_id, unnest(generate_series(min(b), max(b), INTERVAL 1 HOUR)) AS b FROM s3_cells GROUP BY user_id
), s3 AS (
    SELECT g.user_id, g.b AS ts,
           max(CASE WHEN c.event_type = 'signup' THEN c.v END) AS signup
    FROM s3_keys g LEFT JOIN s3_cells c ON c.user_id = g.user_id AND c.b = g.b
    GROUP BY g.user_id, g.b
),
s4_kept AS (
    SELECT user_id, ts, event_type, value FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
      AND event_type IN ('error') AND user_id IN (SELECT c_custkey FROM customer)
), s4_cells AS (
    SELECT user_id, b, event_type, avg(m) AS v FROM (
        SELECT user_id, date_trunc('hour', ts) AS b, ts, event_type, avg(value) AS m
        FROM s4_kept GROUP BY user_id, date_trunc('hour', ts), ts, event_type)
    GROUP BY user_id, b, event_type
), s4_keys AS (
    SELECT user_id, unnest(generate_series(min(b), max(b), INTERVAL 1 HOUR)) AS b FROM s4_cells GROUP BY user_id
), s4 AS (
    SELECT g.user_id, g.b AS ts,
           max(CASE WHEN c.event_type = 'error' THEN c.v END) AS error
    FROM s4_keys g LEFT JOIN s4_cells c ON c.user_id = g.user_id AND c.b = g.b
    GROUP BY g.user_id, g.b
), keys AS (
    SELECT user_id, ts FROM s1 UNION SELECT user_id, ts FROM s2 UNION SELECT user_id, ts FROM s3 UNION SELECT user_id, ts FROM s4
), merged AS (
    SELECT k.user_id, k.ts, s1.click, s1.view, s1.refund, s2.purchase, s3.signup, s4.error,
           list_avg([s1.click, s1.view, s2.purchase]) AS activity
    FROM keys k
    LEFT JOIN s1 ON s1.user_id = k.user_id AND s1.ts = k.ts
    LEFT JOIN s2 ON s2.user_id = k.user_id AND s2.ts = k.ts
    LEFT JOIN s3 ON s3.user_id = k.user_id AND s3.ts = k.ts
    LEFT JOIN s4 ON s4.user_id = k.user_id AND s4.ts = k.ts
), admitted AS (
    SELECT c.c_custkey, min(o.o_orderdate) AS admission
    FROM customer c LEFT JOIN orders o ON o.o_custkey = c.c_custkey GROUP BY c.c_custkey
), flagged AS (
    SELECT m.*, coalesce(bool_or(activity > 100) OVER (PARTITION BY user_id ORDER BY ts
                                                      ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING), false) AS flag
    FROM merged m WHERE user_id IN (SELECT c_custkey FROM admitted WHERE admission > TIMESTAMP '1995-03-01 00:00:00')
), kept AS (SELECT * FROM flagged WHERE NOT (signup IS NULL AND error IS NULL))
SELECT user_id, ts, click, view, flag, signup, error, activity FROM kept
WHERE user_id IN (SELECT user_id FROM kept WHERE flag)
