SELECT period, earlier.*
FROM (SELECT DISTINCT season AS period FROM unique_pitches)
JOIN exact_appearances earlier ON earlier.season < period
