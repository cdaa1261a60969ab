-- uses: block_hours
SELECT DISTINCT * EXCLUDE (hour_no) FROM block_hours
