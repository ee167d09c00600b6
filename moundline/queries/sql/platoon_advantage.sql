SELECT batter, woba_value_L AS woba_vs_left, woba_value_R AS woba_vs_right,
    (woba_value_L::DECIMAL - woba_value_R::DECIMAL)::DOUBLE AS platoon_advantage
FROM batter_vs_pitcher_handedness
