SELECT * FROM batter_vs_pitcher_handedness
