-- uses: flow_rows
SELECT DISTINCT case_id, plant, scenario FROM flow_rows WHERE source_no = 1
