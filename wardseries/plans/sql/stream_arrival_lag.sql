-- Rows, late rows and largest lag per source and hour of arrival.
WITH long AS (
    SELECT 'monvals' AS Source, Datetime AS Time, Entertime FROM monvals
    UNION ALL SELECT 'dervals', Datetime, Entertime FROM dervals
    UNION ALL SELECT 'labres', SampleTime, Entertime FROM labres
    UNION ALL SELECT 'observrec', DateTime, Entertime FROM observrec
)
SELECT Source, date_trunc('hour', Entertime) AS ArrivalHour, count(*) AS Rows,
       count(*) FILTER (WHERE (epoch_us(Entertime) - epoch_us(Time)) > 3600000000) AS LateRows,
       max((epoch_us(Entertime) - epoch_us(Time)) / 1e6) AS MaxLagSeconds
FROM long GROUP BY Source, date_trunc('hour', Entertime)
