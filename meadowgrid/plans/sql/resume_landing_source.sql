WITH messages AS (
    SELECT DISTINCT msg_partition, msg_offset FROM landing_messages
), assigned AS (
    SELECT *, unnest((SELECT list(DISTINCT consumer_group) FROM committed_offsets)) AS consumer_group
    FROM (SELECT msg_partition, min(msg_offset) AS earliest FROM messages GROUP BY msg_partition)
), commits AS (
    SELECT consumer_group, msg_partition, first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS latest
    FROM committed_offsets
    WHERE next_offset IS NOT NULL
    GROUP BY ALL
), starts AS (
    SELECT consumer_group, msg_partition, coalesce(latest, earliest) AS start_offset
    FROM assigned LEFT JOIN commits USING (consumer_group, msg_partition)
)
SELECT consumer_group,
       msg_partition,
       start_offset,
       count(*) FILTER (WHERE msg_offset >= start_offset) AS delivered_count,
       greatest(max(msg_offset) + 1, start_offset) AS end_offset
FROM starts JOIN messages USING (msg_partition)
GROUP BY 1, 2, 3
