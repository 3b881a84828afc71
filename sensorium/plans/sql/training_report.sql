-- Per run and sensor: result counts, mean MAPE in percent, mean MAE and sorted failure messages.
WITH d AS (SELECT DISTINCT * FROM training_runs)
SELECT run_id, sensor_id, count(*) AS n_results, count(*) FILTER (WHERE error IS NULL) AS n_success,
       count(*) FILTER (WHERE error IS NOT NULL) AS n_failed,
       100 * avg(cv_mape) FILTER (WHERE error IS NULL) AS mean_mape_pct,
       avg(cv_mae) FILTER (WHERE error IS NULL) AS mean_cv_mae,
       coalesce(list_sort(list_distinct(list(error) FILTER (WHERE error IS NOT NULL))), []) AS errors
FROM d GROUP BY 1, 2
