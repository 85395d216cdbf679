-- Input rows, distinct rows and removed exact repeats per observation table.
SELECT 'monvals' AS Source, (SELECT count(*) FROM monvals) AS InputRows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM monvals)) AS DistinctRows,
       (SELECT count(*) FROM monvals) - (SELECT count(*) FROM (SELECT DISTINCT * FROM monvals)) AS RemovedRows
UNION ALL
SELECT 'dervals', (SELECT count(*) FROM dervals), (SELECT count(*) FROM (SELECT DISTINCT * FROM dervals)),
       (SELECT count(*) FROM dervals) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dervals))
UNION ALL
SELECT 'labres', (SELECT count(*) FROM labres), (SELECT count(*) FROM (SELECT DISTINCT * FROM labres)),
       (SELECT count(*) FROM labres) - (SELECT count(*) FROM (SELECT DISTINCT * FROM labres))
UNION ALL
SELECT 'observrec', (SELECT count(*) FROM observrec), (SELECT count(*) FROM (SELECT DISTINCT * FROM observrec)),
       (SELECT count(*) FROM observrec) - (SELECT count(*) FROM (SELECT DISTINCT * FROM observrec))
