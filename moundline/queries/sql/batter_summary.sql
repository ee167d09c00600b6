SELECT * FROM batter_overall_summary
