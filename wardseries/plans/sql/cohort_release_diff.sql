WITH new AS (
    SELECT *, true AS here FROM {ventilation_cohort}
), old AS (
    WITH monvals AS (SELECT * FROM main.monvals WHERE Entertime <= TIMESTAMP '2012-04-01'),
         dervals AS (SELECT * FROM main.dervals WHERE Entertime <= TIMESTAMP '2012-04-01'),
         labres AS (SELECT * FROM main.labres WHERE Entertime <= TIMESTAMP '2012-04-01'),
         observrec AS (SELECT * FROM main.observrec WHERE Entertime <= TIMESTAMP '2012-04-01')
    SELECT *, true AS here FROM {ventilation_cohort}
), matched AS (
    SELECT PatientID, old.here AS was, new.here AS now,
           old.MechanicalVentilation IS DISTINCT FROM new.MechanicalVentilation
           OR (old."2010" IS DISTINCT FROM new."2010"
               AND coalesce(abs(old."2010" - new."2010") > 1e-9 * greatest(abs(old."2010"), abs(new."2010")), true))
           OR (old."3200" IS DISTINCT FROM new."3200"
               AND coalesce(abs(old."3200" - new."3200") > 1e-9 * greatest(abs(old."3200"), abs(new."3200")), true))
           OR (old."20000700" IS DISTINCT FROM new."20000700"
               AND coalesce(abs(old."20000700" - new."20000700") > 1e-9 * greatest(abs(old."20000700"), abs(new."20000700")), true))
           OR (old.Temp IS DISTINCT FROM new.Temp
               AND coalesce(abs(old.Temp - new.Temp) > 1e-9 * greatest(abs(old.Temp), abs(new.Temp)), true)) AS differs
    FROM old FULL JOIN new USING (PatientID, DateTime)
)
SELECT PatientID, CASE WHEN count(was) = 0 THEN 'entered' WHEN count(now) = 0 THEN 'left' ELSE 'changed' END AS Change,
       count(*) FILTER (was IS NULL) AS AddedRows, count(*) FILTER (now IS NULL) AS RemovedRows,
       count(*) FILTER (was AND now AND differs) AS ChangedRows
FROM matched GROUP BY PatientID HAVING AddedRows + RemovedRows + ChangedRows > 0
