-- Rows that each stage table loses and keeps when every eighth roster patient withdraws.
WITH withdrawn AS (SELECT PatientID FROM generaldata WHERE Position % 8 = 0),
tables AS (
    SELECT 'monvals_pivot' AS TableName, PatientID FROM {regularise_monitor}
    UNION ALL SELECT 'derv_pivot', PatientID FROM {regularise_derived}
    UNION ALL SELECT 'labres_pivot', PatientID FROM {regularise_lab}
    UNION ALL SELECT 'observ_pivot', PatientID FROM {regularise_observation}
    UNION ALL SELECT 'merged_pivot', PatientID FROM {merge_sources}
    UNION ALL SELECT 'merged_pivot_five_percent', PatientID FROM {merged_sample}
    UNION ALL SELECT 'ventilated_cohort', PatientID FROM {ventilation_cohort}
), names AS (
    SELECT unnest(['monvals_pivot', 'derv_pivot', 'labres_pivot', 'observ_pivot', 'merged_pivot', 'merged_pivot_five_percent',
                   'ventilated_cohort']) AS TableName
)
SELECT n.TableName,
       count(t.PatientID) FILTER (WHERE t.PatientID IN (SELECT PatientID FROM withdrawn)) AS RemovedRows,
       count(t.PatientID) FILTER (WHERE t.PatientID NOT IN (SELECT PatientID FROM withdrawn)) AS RemainingRows
FROM names n LEFT JOIN tables t ON t.TableName = n.TableName
GROUP BY n.TableName
