WITH answers AS (
    SELECT poll_id, network_id, last(capacity ORDER BY fetched_at, response_id) AS capacity
    FROM network_capacity
    GROUP BY poll_id, network_id
),
labelled AS (
    SELECT poll_id, feed_id, entry_idx, coalesce(a.new_label, e.city) AS label, capacity
    FROM network_directory_scan e
    JOIN answers USING (poll_id, network_id)
    LEFT JOIN label_aliases a ON a.label = e.city
    WHERE country = 'US' AND poll_id IN (SELECT poll_id FROM poll_status WHERE outcome = 'ok')
)
SELECT
    poll_id,
    label,
    feed_id,
    (row_number() OVER (PARTITION BY poll_id ORDER BY min(entry_idx)) - 1)::INTEGER AS pos,
    arg_max(capacity, entry_idx) AS capacity
FROM labelled
GROUP BY poll_id, label, feed_id
