SELECT pitcher, player_name, pct_vs_lefties FROM pitcher_overall_summary
