SELECT * FROM paired_pitches
WHERE events IN ('single', 'double', 'triple', 'home_run', 'walk', 'strikeout', 'force_out',
                 'fielders_choice_out', 'grounded_into_double_play')
