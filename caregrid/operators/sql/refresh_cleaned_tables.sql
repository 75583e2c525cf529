SELECT 'patients' AS table_name, count(*) AS n FROM patients
UNION ALL SELECT 'encounters', count(*) FROM encounters
UNION ALL SELECT 'conditions', count(*) FROM conditions
UNION ALL SELECT 'medications', count(*) FROM medications
UNION ALL SELECT 'procedures', count(*) FROM procedures
UNION ALL SELECT 'allergies', count(*) FROM allergies
