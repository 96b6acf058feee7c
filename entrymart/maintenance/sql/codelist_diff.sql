-- uses: codelist_editions
SELECT label, code,
    CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'changed' END AS outcome,
    array_to_string(before, ' | ') AS old_values, array_to_string(after, ' | ') AS new_values
FROM (
    SELECT label, code,
        list(DISTINCT value ORDER BY value) FILTER (edition = 'old') AS before,
        list(DISTINCT value ORDER BY value) FILTER (edition = 'new') AS after
    FROM codelist_editions
    GROUP BY ALL
)
WHERE before IS DISTINCT FROM after
