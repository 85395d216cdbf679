-- Exact nearest-rank percentiles of the archive delay per source.
WITH long AS (
    SELECT 'monvals' AS Source, Datetime AS Time, Entertime FROM monvals
    UNION ALL SELECT 'dervals', Datetime, Entertime FROM dervals
    UNION ALL SELECT 'labres', SampleTime, Entertime FROM labres
    UNION ALL SELECT 'observrec', DateTime, Entertime FROM observrec
), ranked AS (
    SELECT Source, (epoch_us(Entertime) - epoch_us(Time)) / 1e6 AS Lag,
           row_number() OVER (PARTITION BY Source ORDER BY (epoch_us(Entertime) - epoch_us(Time))) AS rn,
           count(*) OVER (PARTITION BY Source) AS n
    FROM long
)
SELECT Source, max(n) AS Rows,
       min(Lag) FILTER (WHERE rn * 100 >= 50 * n) AS P50,
       min(Lag) FILTER (WHERE rn * 100 >= 95 * n) AS P95,
       min(Lag) FILTER (WHERE rn * 100 >= 99 * n) AS P99,
       max(Lag) AS MaxLag
FROM ranked GROUP BY Source
