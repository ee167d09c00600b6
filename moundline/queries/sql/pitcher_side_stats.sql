SELECT pitcher, stand, count(pitch_type) AS total_pitches,
    round_even(avg(COLUMNS('^(woba_|estimated_|launch_|is_).*')), 0) / 1000 AS "\0"
FROM exact_appearances
GROUP BY pitcher, stand
