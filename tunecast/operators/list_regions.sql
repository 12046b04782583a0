-- Sorted distinct regions.
SELECT CAST(row_number() OVER (ORDER BY region ASC NULLS LAST) AS INTEGER) AS pos, region FROM (SELECT DISTINCT region FROM lyrics_scores) r
