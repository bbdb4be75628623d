-- The cleaned tags and fields of the writable points, after their calls' default tags.
{{points}},
{{defaults}},
stamped_values AS (
    SELECT * FROM writable_values v
    WHERE NOT (is_tag AND EXISTS (
        FROM defaults d WHERE d.batch_id = v.batch_id AND d.column_name = v.column_name
    ))
    UNION ALL BY NAME
    SELECT *, true AS is_tag, 'tag' AS column_type
    FROM writable JOIN defaults USING (batch_id)
    WHERE s <> ''
)
