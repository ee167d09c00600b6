SELECT * EXCLUDE (usage_weighted_csw, usage_weighted_stuff, usage_weighted_command)
FROM pitcher_overall_summary
