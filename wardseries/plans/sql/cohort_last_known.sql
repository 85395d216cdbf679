SELECT PatientID, DateTime, MechanicalVentilation,
       last_value("2010" IGNORE NULLS) OVER past AS "2010",
       last_value("3200" IGNORE NULLS) OVER past AS "3200",
       last_value("20000700" IGNORE NULLS) OVER past AS "20000700",
       last_value(Temp IGNORE NULLS) OVER past AS Temp,
       date_diff('minute', max(DateTime) FILTER ("2010" IS NOT NULL) OVER past, DateTime) AS FiO2Age,
       date_diff('minute', max(DateTime) FILTER ("3200" IS NOT NULL) OVER past, DateTime) AS PEEPAge,
       date_diff('minute', max(DateTime) FILTER ("20000700" IS NOT NULL) OVER past, DateTime) AS LeukocytesAge,
       date_diff('minute', max(DateTime) FILTER (Temp IS NOT NULL) OVER past, DateTime) AS TempAge
FROM {ventilation_cohort}
WINDOW past AS (PARTITION BY PatientID ORDER BY DateTime ROWS UNBOUNDED PRECEDING)
