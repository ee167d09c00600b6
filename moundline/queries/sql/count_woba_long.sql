SELECT batter, formatted_name, unnest(['0-0', '2-0', '0-2', '3-1']) AS count_state,
    unnest([woba_0_0, woba_2_0, woba_0_2, woba_3_1]) AS woba
FROM batter_overall_summary
