SELECT 'pitcher' AS role, pitcher AS player_id, player_name FROM plate_appearances
UNION
SELECT 'batter', batter, NULL FROM plate_appearances
