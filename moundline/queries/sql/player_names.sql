SELECT key_mlbam AS batter, name_last, name_first,
    upper(name_last[:1]) || lower(name_last[2:]) || ', '
        || upper(name_first[:1]) || lower(name_first[2:]) AS formatted_name
FROM players
