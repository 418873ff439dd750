WITH series AS (
    SELECT metric, month_start, value
    FROM (SELECT month_start, COLUMNS(* EXCLUDE month_start)::DOUBLE FROM monthly_metric_report)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE month_start)))
)
SELECT now.*, earlier.value AS prior_year,
       (now.value - earlier.value) / nullif(earlier.value, 0) AS growth
FROM series now
LEFT JOIN series earlier
  ON earlier.metric = now.metric AND earlier.month_start = now.month_start - INTERVAL 1 YEAR
