SELECT a.pitcher, a.pitch_type AS from_type, b.pitch_type AS to_type, count(*) AS transitions,
    round_even(1000 * count(*) / sum(count(*)) OVER (PARTITION BY a.pitcher, a.pitch_type), 0)
        / 1000 AS share,
    round_even(avg(if(b.description = 'swinging_strike', 1000, 0)), 0) / 1000 AS whiff_rate
FROM unique_pitches a
JOIN unique_pitches b ON a.game_pk = b.game_pk AND a.at_bat_number = b.at_bat_number
    AND a.pitcher = b.pitcher AND b.pitch_number = a.pitch_number + 1
WHERE a.pitch_type IS NOT NULL AND b.pitch_type IS NOT NULL
GROUP BY a.pitcher, a.pitch_type, b.pitch_type
