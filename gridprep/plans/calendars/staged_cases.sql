-- uses: case_stages
SELECT DISTINCT case_id, case_start FROM case_stages
