-- uses: case_stages
SELECT *, start_date + unnest(range(n_days))::INT AS cal_date FROM case_stages
