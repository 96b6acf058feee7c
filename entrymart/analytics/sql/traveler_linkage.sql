WITH RECURSIVE uses AS (
    SELECT cicid, 'admission ' || admnum AS number FROM i94_records WHERE admnum > 0 AND cicid IS NOT NULL
    UNION
    SELECT cicid, 'file ' || insnum FROM i94_records WHERE insnum <> '' AND cicid IS NOT NULL
), spokes AS (
    SELECT cicid, min(cicid) OVER (PARTITION BY number) AS hub FROM uses
), links AS (
    SELECT cicid AS a, hub AS b FROM spokes UNION SELECT hub, cicid FROM spokes
), reached AS (
    SELECT DISTINCT cicid, cicid AS origin FROM i94_records WHERE cicid IS NOT NULL
    UNION
    SELECT b, origin FROM reached JOIN links ON a = cicid WHERE b > origin
)
SELECT cicid, min(origin) AS traveler_id, count(*) OVER (PARTITION BY min(origin)) AS visits FROM reached GROUP BY cicid
