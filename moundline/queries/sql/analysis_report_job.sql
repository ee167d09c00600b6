SELECT analysis, if(row_count > 0, 'saved', 'empty') AS status, row_count
FROM (
    SELECT 'velocity_matrix' AS analysis, count(*) AS row_count FROM velocity_matrix
    UNION ALL SELECT 'stuff_command_quadrants', count(*) FROM stuff_command_quadrants
    UNION ALL SELECT 'arsenal_profile', count(*) FROM arsenal_profile
    UNION ALL SELECT 'contact_quality_view', count(*) FROM contact_quality_view
    UNION ALL SELECT 'discipline_view', count(*) FROM discipline_view
    UNION ALL SELECT 'platoon_advantage', count(*) FROM platoon_advantage
    UNION ALL SELECT 'platoon_matrix', count(*) FROM platoon_matrix
    UNION ALL SELECT 'velocity_contact_pairs',
        least(50, count(*), (SELECT count(*) FROM batter_overall_stats))
        FROM pitcher_overall_summary
    UNION ALL SELECT 'league_pitch_mix', count(*) FROM league_pitch_mix
    UNION ALL SELECT 'power_contact_quadrants', count(*) FROM power_contact_quadrants
    UNION ALL SELECT 'count_woba_distribution', count(*) FROM count_woba_distribution
    UNION ALL SELECT 'pressure_trend', count(*) FROM pressure_trend)
