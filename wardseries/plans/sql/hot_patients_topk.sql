-- The ten patients with the most monitor rows and their share of the table.
WITH counts AS (SELECT PatientID, count(*) AS Rows FROM monvals GROUP BY PatientID)
SELECT PatientID, Rows, Rows / (SELECT count(*) FROM monvals) AS Share,
       CAST(row_number() OVER (ORDER BY Rows DESC, PatientID) AS INTEGER) AS Rank
FROM counts ORDER BY Rows DESC, PatientID LIMIT 10
