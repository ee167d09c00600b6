-- One summary per period and pitcher id.
SELECT * FROM pitcher_summaries_by_period
QUALIFY row_number() OVER (
    PARTITION BY period, pitcher ORDER BY total_pitches DESC, player_name) = 1
