-- with requested_pairs in place of meetings
SELECT features.*, list_count([on_1b, on_2b, on_3b])::INT AS runners_on,
    coalesce(on_2b, on_3b) IS NOT NULL AS risp
FROM matchup_interactions features JOIN matchup_requests USING (request_id)
