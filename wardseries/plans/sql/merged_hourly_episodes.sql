WITH flags AS (
    SELECT PatientID, DateTime,
           coalesce(bool_or(etCO2 > 1) OVER (PARTITION BY PatientID ORDER BY DateTime
                                             ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING), false) AS flagged
    FROM {hourly_grid_merged}
), starts AS (
    SELECT *, flagged AND NOT coalesce(lag(flagged) OVER (PARTITION BY PatientID ORDER BY DateTime), false) AS fresh
    FROM flags
), runs AS (
    SELECT *, sum(fresh::INT) OVER (PARTITION BY PatientID ORDER BY DateTime) AS run FROM starts
)
SELECT PatientID, min(DateTime) AS EpisodeStart, max(DateTime) AS EpisodeEnd, count(*) AS Rows
FROM runs WHERE flagged GROUP BY PatientID, run
