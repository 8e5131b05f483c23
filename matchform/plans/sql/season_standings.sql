-- uses: team_timeline
SELECT competition, season, t.team,
       (row_number() OVER (PARTITION BY competition, season
                           ORDER BY sum(t.points) DESC, sum(t.goals_for - t.goals_against) DESC,
                                    sum(t.goals_for) DESC, t.team))::INT AS place,
       count(*) AS played,
       count(*) FILTER (t.points = 3) AS wins,
       count(*) FILTER (t.points = 1) AS draws,
       count(*) FILTER (t.points = 0) AS losses,
       sum(t.goals_for)::BIGINT AS goals_for, sum(t.goals_against)::BIGINT AS goals_against,
       sum(t.points)::BIGINT AS points, sum(t.xg) AS xg_for, sum(o.xg) AS xg_against
FROM team_timeline t
JOIN team_timeline o ON o.match_id = t.match_id AND o.is_home <> t.is_home
JOIN match_headers h ON h.match_id = t.match_id
WHERE competition IS NOT NULL AND season IS NOT NULL
GROUP BY competition, season, t.team
