SELECT start_dt::DATE AS start_dt, end_dt::DATE AS end_dt
FROM (VALUES ('2020-07-23', '2020-10-27'), ('2021-04-01', '2021-11-02'),
             ('2022-04-07', '2022-11-05'), ('2023-03-30', '2023-11-01'),
             ('2024-04-01', '2024-10-30')) spans(start_dt, end_dt)
