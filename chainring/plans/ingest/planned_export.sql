-- The current workouts of the first half of 2025.
-- needs: current_workouts
SELECT * FROM current_workouts WHERE start_time::DATE BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
