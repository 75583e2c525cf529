SELECT CAST(date_trunc('month', start_ts AT TIME ZONE 'UTC') AS DATE) AS month, hospital_id,
       count(*) AS visits, count(DISTINCT patient_id) AS patients,
       CAST(sum(total_fee) AS DECIMAL(28,2)) AS revenue
FROM encounters GROUP BY 1, 2
