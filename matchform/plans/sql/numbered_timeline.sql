-- uses: team_timeline
SELECT *,
       row_number() OVER (PARTITION BY team ORDER BY date, is_home DESC, match_id) AS match_no,
       row_number() OVER (PARTITION BY team, is_home ORDER BY date, match_id) AS venue_no
FROM team_timeline
