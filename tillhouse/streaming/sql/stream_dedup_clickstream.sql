-- uses: merge_events_once
SELECT * EXCLUDE (load_date) FROM merge_events_once
