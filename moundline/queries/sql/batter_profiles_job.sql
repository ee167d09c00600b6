-- with both_downloads in place of source_pitches
SELECT summary.*,
    (SELECT count(*) FROM batter_pitch_type_stats own WHERE own.batter = summary.batter)
        AS pitch_type_rows,
    (SELECT count(pitch_type) FROM plate_appearances own
     WHERE own.batter = summary.batter AND p_throws IN ('L', 'R')) AS pitches_faced
FROM (
    SELECT COLUMNS(lambda name: NOT regexp_matches(name, '_(L|R|\d_\d)$'))
    FROM batter_overall_summary
) summary
