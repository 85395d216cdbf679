WITH matches AS MATERIALIZED (
    SELECT * FROM {pneumonia_case_controls}
), series AS (
    SELECT DISTINCT 'case' AS Role, m.CaseID, 0 AS Rank, m.CaseID AS PatientID, o.DiagnosisTime AS anchor
    FROM matches m JOIN outcomes o ON o.PatientID = m.CaseID
    UNION ALL SELECT 'control', CaseID, Rank, ControlID, ReferenceTime FROM matches
), daily AS (
    SELECT s.Role, s.CaseID, s.Rank, floor((epoch_us(r.DateTime) - epoch_us(s.anchor)) / 86400000000.0)::INT AS Day,
           median(r."2010") AS FiO2, median(r."3200") AS PEEP, median(r."20000700") AS Leukocytes, median(r.Temp) AS Temp
    FROM series s JOIN {merge_sources} r ON r.PatientID = s.PatientID GROUP BY ALL
)
SELECT Role, Day, count(*) AS Series, median(FiO2) AS FiO2, median(PEEP) AS PEEP, median(Leukocytes) AS Leukocytes, median(Temp) AS Temp
FROM daily GROUP BY Role, Day
