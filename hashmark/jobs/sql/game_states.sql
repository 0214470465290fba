-- The lead, spread and field position before each play that belongs to one game, and who won it.
-- needs: game_covers
WITH feed AS (
    SELECT DISTINCT * EXCLUDE (play_text)
        REPLACE (if(posteam = 'LA', 'LAR', posteam) AS posteam, if(defteam = 'LA', 'LAR', defteam) AS defteam)
    FROM plays WHERE season BETWEEN 2000 AND 2022
), matched AS (
    SELECT *, if(posteam = team_home_id, 1, -1) AS side
    FROM feed JOIN game_covers ON game_date = schedule_date
    WHERE posteam <> defteam AND posteam IN (team_home_id, team_away_id) AND defteam IN (team_home_id, team_away_id)
    QUALIFY count(*) OVER (PARTITION BY play_id) = 1
)
SELECT play_id, season, qtr, schedule_date, team_home_id, team_away_id,
    coalesce(sum(side * points) OVER (
        PARTITION BY schedule_date, team_home_id, team_away_id ORDER BY play_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0)::BIGINT AS home_lead,
    home_team_spread, side, side * yardline_100 AS field, (score_home > score_away)::INT AS won
FROM matched
