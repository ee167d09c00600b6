SELECT batter_side, pitcher_hand,
    count(if(pitcher_hand = 'L', woba_value_L, woba_value_R)) AS batters,
    avg(if(pitcher_hand = 'L', woba_value_L, woba_value_R)) AS woba
FROM (VALUES ('L', 'L'), ('L', 'R'), ('R', 'L'), ('R', 'R')) cells(batter_side, pitcher_hand)
LEFT JOIN batter_overall_summary USING (batter_side)
GROUP BY batter_side, pitcher_hand
