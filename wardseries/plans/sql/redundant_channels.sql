WITH means AS MATERIALIZED (
    SELECT m.Source, m.VariableID, m.PatientID, m.Minute, round(m.Value, 6) AS v
    FROM {minute_means_long} m LEFT JOIN variablerefs r ON r.VariableID = m.VariableID
    WHERE coalesce(round(m.Value, 6) >= r.LowerBound, true) AND coalesce(round(m.Value, 6) <= r.UpperBound, true)
)
SELECT a.Source AS SourceA, a.VariableID AS VariableA, b.Source AS SourceB, b.VariableID AS VariableB, count(*) AS Minutes,
       count(DISTINCT a.PatientID) AS Patients, avg(abs(a.v - b.v)) AS MeanAbsDiff,
       CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN round(corr(a.v, b.v), 6) END AS Correlation
FROM means a JOIN means b ON a.PatientID = b.PatientID AND a.Minute = b.Minute
    AND (a.VariableID < b.VariableID OR a.VariableID = b.VariableID AND a.Source < b.Source)
GROUP BY ALL
