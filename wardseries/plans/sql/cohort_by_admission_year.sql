-- Patients, eligible, with data and in cohort, per admission year.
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
),
der_kept AS (
    SELECT PatientID, Datetime AS t, VariableID, Value FROM dervals
    WHERE Value IS NOT NULL AND NOT isnan(Value) AND VariableID IN (30010009) AND PatientID IN (SELECT PatientID FROM generaldata)
), der_per_time AS (
    SELECT PatientID, date_trunc('minute', t) AS b, t, VariableID, avg(Value) AS m
    FROM der_kept GROUP BY PatientID, date_trunc('minute', t), t, VariableID
), der_cells AS (
    SELECT PatientID, b, VariableID, avg(m) AS v FROM der_per_time GROUP BY PatientID, b, VariableID
), der_spans AS (
    SELECT PatientID, min(b) AS lo, max(b) AS hi FROM der_cells GROUP BY PatientID
), der_keys AS (
    SELECT PatientID, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS b FROM der_spans
), der AS (
    SELECT g.PatientID, g.b AS Datetime,
           max(CASE WHEN c.VariableID = 30010009 THEN c.v END) AS "30010009"
    FROM der_keys g LEFT JOIN der_cells c ON c.PatientID = g.PatientID AND c.b = g.b
    GROUP BY g.PatientID, g.b
),
lab_kept AS (
    SELECT PatientID, SampleTime AS t, VariableID, Value FROM labres
    WHERE Value IS NOT NULL AND NOT isnan(Value) AND VariableID IN (20000700) AND PatientID IN (SELECT PatientID FROM generaldata)
), lab_per_time AS (
    SELECT PatientID, date_trunc('minute', t) AS b, t, VariableID, avg(Value) AS m
    FROM lab_kept GROUP BY PatientID, date_trunc('minute', t), t, VariableID
), lab_cells AS (
    SELECT PatientID, b, VariableID, avg(m) AS v FROM lab_per_time GROUP BY PatientID, b, VariableID
), lab_spans AS (
    SELECT PatientID, min(b) AS lo, max(b) AS hi FROM lab_cells GROUP BY PatientID
), lab_keys AS (
    SELECT PatientID, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS b FROM lab_spans
), lab AS (
    SELECT g.PatientID, g.b AS SampleTime,
           max(CASE WHEN c.VariableID = 20000700 THEN c.v END) AS "20000700"
    FROM lab_keys g LEFT JOIN lab_cells c ON c.PatientID = g.PatientID AND c.b = g.b
    GROUP BY g.PatientID, g.b
),
obs_kept AS (
    SELECT PatientID, DateTime AS t, VariableID, Value FROM observrec
    WHERE Value IS NOT NULL AND NOT isnan(Value) AND VariableID IN (15001552) AND PatientID IN (SELECT PatientID FROM generaldata)
), obs_per_time AS (
    SELECT PatientID, date_trunc('minute', t) AS b, t, VariableID, avg(Value) AS m
    FROM obs_kept GROUP BY PatientID, date_trunc('minute', t), t, VariableID
), obs_cells AS (
    SELECT PatientID, b, VariableID, avg(m) AS v FROM obs_per_time GROUP BY PatientID, b, VariableID
), obs_spans AS (
    SELECT PatientID, min(b) AS lo, max(b) AS hi FROM obs_cells GROUP BY PatientID
), obs_keys AS (
    SELECT PatientID, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS b FROM obs_spans
), obs AS (
    SELECT g.PatientID, g.b AS DateTime,
           max(CASE WHEN c.VariableID = 15001552 THEN c.v END) AS "15001552"
    FROM obs_keys g LEFT JOIN obs_cells c ON c.PatientID = g.PatientID AND c.b = g.b
    GROUP BY g.PatientID, g.b
), merged_keys AS (
    SELECT PatientID, Datetime AS DateTime FROM mon
    UNION
    SELECT PatientID, Datetime AS DateTime FROM der
    UNION
    SELECT PatientID, SampleTime AS DateTime FROM lab
    UNION
    SELECT PatientID, DateTime AS DateTime FROM obs
), merged AS (
    SELECT k.PatientID, k.DateTime, mon."4000", mon."8280", mon."2010", mon."2600", mon."2610", mon."3845", mon."2410", mon."2400", mon."3110", mon."3200", mon."3000", mon."320", mon."300", mon."310", mon."5685", mon."341", mon."2200", mon."8290", mon."2510", mon."2520", mon."2530", mon."2900", mon."2910", mon."3501", mon."3730", mon."410", mon."7100", mon."400", mon."7120", der."30010009", lab."20000700", obs."15001552",
           list_avg([mon."4000", mon."8280"]) AS SpO2,
           list_avg([mon."2200", mon."8290", der."30010009"]) AS etCO2,
           list_avg([mon."410", mon."7100", mon."400", mon."7120"]) AS Temp
    FROM merged_keys k
    LEFT JOIN mon ON mon.PatientID = k.PatientID AND mon.Datetime = k.DateTime
    LEFT JOIN der ON der.PatientID = k.PatientID AND der.Datetime = k.DateTime
    LEFT JOIN lab ON lab.PatientID = k.PatientID AND lab.SampleTime = k.DateTime
    LEFT JOIN obs ON obs.PatientID = k.PatientID AND obs.DateTime = k.DateTime
), eligible AS (
    SELECT * FROM merged
    WHERE PatientID IN (SELECT PatientID FROM generaldata WHERE AdmissionTime > TIMESTAMP '2008-01-01 00:00:00')
), flagged AS (
    SELECT e.*, coalesce(bool_or(etCO2 > 1) OVER (PARTITION BY PatientID ORDER BY DateTime
                                                  ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING), false)
                AS MechanicalVentilation
    FROM eligible e
), kept AS (
    SELECT * FROM flagged
    WHERE NOT ("2010" IS NULL AND "3200" IS NULL AND "20000700" IS NULL AND Temp IS NULL)
), allflags AS (
    SELECT m.*, coalesce(bool_or(etCO2 > 1) OVER (PARTITION BY PatientID ORDER BY DateTime
                                                  ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING), false)
                AS MechanicalVentilation
    FROM merged m
), roster AS (
    SELECT DISTINCT PatientID, AdmissionTime FROM generaldata
), elig AS (
    SELECT r.PatientID, r.AdmissionTime,
           coalesce(r.AdmissionTime > TIMESTAMP '2008-01-01 00:00:00', false) AS AdmittedAfterCutoff,
           r.PatientID IN (SELECT PatientID FROM merged) AS HasMergedRows,
           r.PatientID IN (SELECT PatientID FROM allflags WHERE MechanicalVentilation) AS EverFlagged,
           r.PatientID IN (SELECT PatientID FROM kept WHERE MechanicalVentilation) AS InCohort
    FROM roster r
)
SELECT CAST(year(AdmissionTime) AS INTEGER) AS AdmissionYear, count(*) AS Patients,
       count(*) FILTER (WHERE AdmittedAfterCutoff) AS Eligible, count(*) FILTER (WHERE HasMergedRows) AS WithData,
       count(*) FILTER (WHERE InCohort) AS InCohort
FROM elig GROUP BY year(AdmissionTime)
