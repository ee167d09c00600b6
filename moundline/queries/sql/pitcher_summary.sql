SELECT * FROM pitcher_overall_summary
