-- Derived end-tidal CO2 on a dense per-patient minute grid.
WITH der_kept AS (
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
)
SELECT * FROM der
