SELECT pitcher, batter, count(*) AS meetings FROM plate_appearances GROUP BY ALL
