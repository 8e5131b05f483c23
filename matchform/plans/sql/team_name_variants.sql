SELECT team, uses,
       first(team) OVER (PARTITION BY spelling ORDER BY uses DESC, team) AS main_name,
       count(*) OVER (PARTITION BY spelling) AS spellings
FROM (
    SELECT team, count(*) AS uses, trim(regexp_replace(lower(nfc_normalize(team)), ' +', ' ', 'g'), ' ') AS spelling
    FROM (SELECT unnest([home_team, away_team]) AS team FROM shot_log)
    WHERE team IS NOT NULL
    GROUP BY team
)
QUALIFY spellings > 1
