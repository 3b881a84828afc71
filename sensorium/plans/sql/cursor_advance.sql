-- Station cursors after the landed requests, stopping at the first failed slice.
WITH s AS (
    SELECT box_id, sensor_id, chunk_from AT TIME ZONE 'UTC' AS chunk_from, chunk_to AT TIME ZONE 'UTC' AS chunk_to,
           coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END, false) AS success
    FROM reading_payloads
), ps AS (
    SELECT box_id, chunk_from, chunk_to, sensor_id, bool_or(success) AS ok FROM s GROUP BY 1, 2, 3, 4
), sl AS (
    SELECT box_id, chunk_from, chunk_to, bool_and(ok) AS slice_ok FROM ps GROUP BY 1, 2, 3
), b AS (
    SELECT box_id, bool_and(slice_ok) AS all_succeeded, max(chunk_to) AS last_to,
           min(chunk_from) FILTER (WHERE NOT slice_ok) AS first_failed
    FROM sl GROUP BY 1
)
SELECT st.box_id, st.last_data_fetched AT TIME ZONE 'UTC' AS old_cursor,
       CASE WHEN b.all_succeeded IS NULL THEN st.last_data_fetched AT TIME ZONE 'UTC'
            ELSE greatest(st.last_data_fetched AT TIME ZONE 'UTC',
                          CASE WHEN b.all_succeeded THEN b.last_to ELSE b.first_failed END) END AS new_cursor,
       b.all_succeeded
FROM stations st LEFT JOIN b USING (box_id)
