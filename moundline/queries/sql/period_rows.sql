-- The rows behind each period's profiles. By default all seasons form one period.
SELECT 0 AS period, * FROM exact_appearances
