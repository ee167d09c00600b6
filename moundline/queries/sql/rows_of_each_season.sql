SELECT season AS period, * FROM exact_appearances
