WITH bd AS (SELECT min(income) AS lo, max(income) AS hi FROM patients),
w AS (SELECT hi, CAST(ceil((hi - lo) / 10) AS BIGINT) AS w FROM bd),
bands AS (SELECT i, CASE WHEN i = 0 THEN 0 ELSE i * w + 1 END AS band_lo,
                 CASE WHEN w = 0 THEN hi ELSE (i + 1) * w END AS band_hi
          FROM w, range(0, CASE WHEN w = 0 THEN 1 ELSE hi // w + 1 END) r(i) WHERE hi IS NOT NULL),
races AS (SELECT DISTINCT race FROM patients WHERE race IS NOT NULL AND race <> 'other'),
cells AS (SELECT r.race, b.i, b.band_lo, b.band_hi,
                 (SELECT count(*) FROM patients p WHERE p.race = r.race AND p.income BETWEEN b.band_lo AND b.band_hi) AS total,
                 (SELECT count(*) FROM patients p WHERE p.race = r.race AND p.income BETWEEN b.band_lo AND b.band_hi
                    AND p.death_date IS NOT NULL) AS dead
          FROM races r, bands b)
SELECT race, 'Q' || i AS band, band_lo, band_hi, floor(dead / greatest(total, 1) * 1000 + 0.5) / 1000 AS probability
FROM cells
