-- Monitor readings on a dense per-patient minute grid.
WITH mon_kept AS (
    SELECT PatientID, Datetime AS t, VariableID, Value FROM monvals
    WHERE Value IS NOT NULL AND NOT isnan(Value) AND VariableID IN (4000, 8280, 2010, 2600, 2610, 3845, 2410, 2400, 3110, 3200, 3000, 320, 300, 310, 5685, 341, 2200, 8290, 2510, 2520, 2530, 2900, 2910, 3501, 3730, 410, 7100, 400, 7120) AND PatientID IN (SELECT PatientID FROM generaldata)
), mon_per_time AS (
    SELECT PatientID, date_trunc('minute', t) AS b, t, VariableID, avg(Value) AS m
    FROM mon_kept GROUP BY PatientID, date_trunc('minute', t), t, VariableID
), mon_cells AS (
    SELECT PatientID, b, VariableID, avg(m) AS v FROM mon_per_time GROUP BY PatientID, b, VariableID
), mon_spans AS (
    SELECT PatientID, min(b) AS lo, max(b) AS hi FROM mon_cells GROUP BY PatientID
), mon_keys AS (
    SELECT PatientID, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS b FROM mon_spans
), mon AS (
    SELECT g.PatientID, g.b AS Datetime,
           max(CASE WHEN c.VariableID = 4000 THEN c.v END) AS "4000",
           max(CASE WHEN c.VariableID = 8280 THEN c.v END) AS "8280",
           max(CASE WHEN c.VariableID = 2010 THEN c.v END) AS "2010",
           max(CASE WHEN c.VariableID = 2600 THEN c.v END) AS "2600",
           max(CASE WHEN c.VariableID = 2610 THEN c.v END) AS "2610",
           max(CASE WHEN c.VariableID = 3845 THEN c.v END) AS "3845",
           max(CASE WHEN c.VariableID = 2410 THEN c.v END) AS "2410",
           max(CASE WHEN c.VariableID = 2400 THEN c.v END) AS "2400",
           max(CASE WHEN c.VariableID = 3110 THEN c.v END) AS "3110",
           max(CASE WHEN c.VariableID = 3200 THEN c.v END) AS "3200",
           max(CASE WHEN c.VariableID = 3000 THEN c.v END) AS "3000",
           max(CASE WHEN c.VariableID = 320 THEN c.v END) AS "320",
           max(CASE WHEN c.VariableID = 300 THEN c.v END) AS "300",
           max(CASE WHEN c.VariableID = 310 THEN c.v END) AS "310",
           max(CASE WHEN c.VariableID = 5685 THEN c.v END) AS "5685",
           max(CASE WHEN c.VariableID = 341 THEN c.v END) AS "341",
           max(CASE WHEN c.VariableID = 2200 THEN c.v END) AS "2200",
           max(CASE WHEN c.VariableID = 8290 THEN c.v END) AS "8290",
           max(CASE WHEN c.VariableID = 2510 THEN c.v END) AS "2510",
           max(CASE WHEN c.VariableID = 2520 THEN c.v END) AS "2520",
           max(CASE WHEN c.VariableID = 2530 THEN c.v END) AS "2530",
           max(CASE WHEN c.VariableID = 2900 THEN c.v END) AS "2900",
           max(CASE WHEN c.VariableID = 2910 THEN c.v END) AS "2910",
           max(CASE WHEN c.VariableID = 3501 THEN c.v END) AS "3501",
           max(CASE WHEN c.VariableID = 3730 THEN c.v END) AS "3730",
           max(CASE WHEN c.VariableID = 410 THEN c.v END) AS "410",
           max(CASE WHEN c.VariableID = 7100 THEN c.v END) AS "7100",
           max(CASE WHEN c.VariableID = 400 THEN c.v END) AS "400",
           max(CASE WHEN c.VariableID = 7120 THEN c.v END) AS "7120"
    FROM mon_keys g LEFT JOIN mon_cells c ON c.PatientID = g.PatientID AND c.b = g.b
    GROUP BY g.PatientID, g.b
)
SELECT * FROM mon
