SELECT 'patients' AS table_name, count(*) AS n FROM patients
UNION ALL SELECT 'procedures', count(*) FROM procedures
UNION ALL SELECT 'encounters', count(*) FROM encounters
