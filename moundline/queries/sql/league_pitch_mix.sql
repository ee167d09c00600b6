SELECT pitch_name, avg(pitch_type_percentage) AS avg_usage_pct, avg(csw_rate) AS avg_csw_rate,
    count(*) AS num_pitchers, sum(total_pitches)::BIGINT AS total_pitches
FROM pitcher_profile_by_pitch_type
GROUP BY pitch_name
