-- Pearson's coefficient for each pair of the 15 columns.
-- needs: duration_cells
SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS n_rows,
    CASE WHEN min(a.cell) < max(a.cell) AND min(b.cell) < max(b.cell) THEN corr(a.cell, b.cell) END AS correlation
FROM duration_cells a JOIN duration_cells b USING (athlete_id, activity_id, ride_date)
WHERE a.column_no < b.column_no
GROUP BY ALL
