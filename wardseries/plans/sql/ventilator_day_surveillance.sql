WITH RECURSIVE flags AS (
    SELECT *, coalesce(bool_or(etCO2 > 1) OVER (PARTITION BY PatientID ORDER BY DateTime
                                                ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING), false) AS flagged
    FROM {merge_sources}
), days AS MATERIALIZED (
    SELECT PatientID, DateTime::DATE AS Day, min("2010") FILTER ("2010" BETWEEN 21 AND 100) AS MinFiO2,
           greatest(min("3200") FILTER ("3200" >= 0), CASE WHEN count(*) FILTER ("3200" >= 0) > 0 THEN 5 END) AS MinPEEP
    FROM flags GROUP BY 1, 2 HAVING bool_or(flagged)
), worse AS MATERIALIZED (
    SELECT d.PatientID, d.Day
    FROM days d
    JOIN days a ON a.PatientID = d.PatientID AND a.Day = d.Day - 2
    JOIN days b ON b.PatientID = d.PatientID AND b.Day = d.Day - 1
    JOIN days n ON n.PatientID = d.PatientID AND n.Day = d.Day + 1
    WHERE (round(b.MinFiO2 - a.MinFiO2, 6) <= 0 AND round(d.MinFiO2 - a.MinFiO2, 6) >= 20 AND round(n.MinFiO2 - a.MinFiO2, 6) >= 20)
       OR (round(b.MinPEEP - a.MinPEEP, 6) <= 0 AND round(d.MinPEEP - a.MinPEEP, 6) >= 3 AND round(n.MinPEEP - a.MinPEEP, 6) >= 3)
), onsets AS (
    SELECT PatientID, min(Day) AS Day FROM worse GROUP BY 1
    UNION ALL
    SELECT o.PatientID, min(w.Day) FROM onsets o JOIN worse w ON w.PatientID = o.PatientID AND w.Day >= o.Day + 14 GROUP BY 1
)
SELECT d.*, o.Day IS NOT NULL AS EventOnset
FROM days d LEFT JOIN onsets o ON o.PatientID = d.PatientID AND o.Day = d.Day
