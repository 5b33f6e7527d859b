-- Lines per buyer and month with the ratio to the buyer's previous month that has lines.
WITH monthly AS (
    SELECT smtr_name, strftime(submit_time, '%Y%m') AS month, count(*) AS lines
    FROM cleaned GROUP BY 1, 2
)
SELECT smtr_name, month, lines,
       lag(lines) OVER (PARTITION BY smtr_name ORDER BY month) AS prev_lines,
       lines / lag(lines) OVER (PARTITION BY smtr_name ORDER BY month) AS ratio
FROM monthly
