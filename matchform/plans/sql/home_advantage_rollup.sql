-- uses: match_table
SELECT grain,
       if(contains(grain, 'competition'), coalesce(competition, 'unknown'), 'all') AS competition,
       if(contains(grain, 'season'), coalesce(season, 'unknown'), 'all') AS season,
       count(*) AS matches,
       avg((home_goals > away_goals)::INT) AS home_share,
       avg((home_goals = away_goals)::INT) AS draw_share,
       avg((home_goals < away_goals)::INT) AS away_share,
       avg(home_goals) AS mean_home_goals, avg(away_goals) AS mean_away_goals,
       avg(shot_xg_sum_h) AS mean_home_xg, avg(shot_xg_sum_a) AS mean_away_xg
FROM (
    SELECT m.*, competition, season, unnest(['competition_season', 'competition', 'season', 'all']) AS grain
    FROM match_table m JOIN match_headers USING (match_id)
)
GROUP BY 1, 2, 3
