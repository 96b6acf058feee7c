-- uses: delivered_fields
-- The data lines with their fault, if any.
SELECT *,
    CASE
        WHEN len(fields) < 12 THEN 'too_few_fields'
        WHEN len(fields) > 12 THEN 'too_many_fields'
        WHEN source = 'airports' AND fields[4] IS NOT NULL AND doubles[4] IS NULL THEN 'bad_number'
        WHEN source = 'demographics' AND list_bool_or(
            [fields[i] IS NOT NULL AND doubles[i] IS NULL FOR i IN [3, 9]]
            || [fields[i] IS NOT NULL AND ints[i] IS NULL FOR i IN [4, 5, 6, 7, 8, 12]]
        ) THEN 'bad_number'
    END AS fault
FROM delivered_fields
