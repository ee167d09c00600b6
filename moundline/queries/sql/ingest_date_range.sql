SELECT * FROM pitches WHERE game_date BETWEEN DATE '2024-04-01' AND DATE '2024-10-30'
