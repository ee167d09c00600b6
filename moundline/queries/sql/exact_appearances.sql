-- Plate appearances with measurements and flags as whole thousandths, so that sums are exact.
SELECT game_pk, at_bat_number, pitch_number, year(game_date)::INT AS season, pitcher, batter,
    player_name, p_throws, stand, pitch_type, pitch_name, balls, strikes, runners_on,
    (COLUMNS('^(release_sp|pfx_|plate_|launch_|estimated_|woba_).*')::DECIMAL(12, 3) * 1000)::BIGINT
        AS "\0",
    COLUMNS('^(in_zone|is_.*|swung_.*|made_contact|risp|high_leverage)$')::INT * 1000 AS "\0"
FROM plate_appearances
