SELECT * FROM profile_total_checks
