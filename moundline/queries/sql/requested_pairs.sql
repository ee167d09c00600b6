SELECT request_id, pitcher, batter FROM matchup_requests
