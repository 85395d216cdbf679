SELECT row_number() OVER (ORDER BY r.Position, m.PatientID, m.DateTime) AS RowNumber, m.*
FROM {merge_sources} m JOIN (SELECT DISTINCT PatientID, Position FROM generaldata) r ON r.PatientID = m.PatientID
