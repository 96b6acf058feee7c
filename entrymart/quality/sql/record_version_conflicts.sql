-- uses: stage_immigration
WITH visits AS (
    SELECT cicid, count(*) AS versions,
        if(count(DISTINCT [COLUMNS(* EXCLUDE cicid)]) > 1, any_value(alias(COLUMNS(* EXCLUDE cicid))), NULL)
    FROM stage_immigration
    WHERE cicid IS NOT NULL
    GROUP BY cicid
)
SELECT cicid, versions, concat_ws(',', *COLUMNS(* EXCLUDE (cicid, versions))) AS changed_columns
FROM visits
WHERE versions > 1
