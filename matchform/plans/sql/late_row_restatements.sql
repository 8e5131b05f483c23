-- uses: features_by_year
WITH builds AS (SELECT * FROM features_by_year WHERE kickoff < TIMESTAMP '2024-01-01')
SELECT match_id,
       CASE WHEN o.outcome IS NULL THEN 'added' WHEN n.outcome IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       ((o.kickoff <> n.kickoff)::INT + (o.home_team <> n.home_team)::INT + (o.away_team <> n.away_team)::INT
        + (o.outcome <> n.outcome)::INT
        + len([i FOR i IN range(1, 18) IF abs(o.features[i] - n.features[i]) > 1e-9]))::INT AS changed_columns,
       o.outcome AS old_outcome, n.outcome AS new_outcome
FROM (SELECT * FROM builds WHERE up_to = 2023) o
FULL JOIN (SELECT * FROM builds WHERE up_to = (SELECT max(year(received_at)) FROM shot_log)) n USING (match_id)
WHERE changed_columns IS DISTINCT FROM 0
