-- Lines per supplier and Monday-based week of the year.
SELECT sup_short_name,
       strftime(submit_time, '%Y') || lpad(CAST(floor((dayofyear(submit_time) - 1 + 7 - isodow(submit_time) + 1) / 7) AS INTEGER)::VARCHAR, 2, '0') AS week,
       count(*) AS lines
FROM cleaned GROUP BY 1, 2
