SELECT pitcher, player_name, usage_weighted_command, usage_weighted_stuff, total_pitches,
    overall_whiff_rate, overall_woba_against, repertoire_size,
    median(usage_weighted_command) OVER () AS median_command,
    median(usage_weighted_stuff) OVER () AS median_stuff,
    ['neither', 'command_only', 'stuff_only', 'elite'][1
        + (usage_weighted_command >= median_command)::INT
        + 2 * (usage_weighted_stuff >= median_stuff)::INT] AS quadrant
FROM pitcher_overall_summary
