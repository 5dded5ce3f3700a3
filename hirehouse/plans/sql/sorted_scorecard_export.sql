-- The scorecard rows with their place in opening order.
-- uses: fact_pic_tracking
SELECT row_number() OVER (ORDER BY opening_id, employee_code) AS position, opening_id, employee_code, total_uv
FROM fact_pic_tracking
