-- uses: complete_lines
SELECT * FROM complete_lines QUALIFY row_number() OVER (PARTITION BY case_id, line_name ORDER BY seq) = 1
