-- uses: valid_events
SELECT * EXCLUDE (topic) FROM valid_events WHERE topic = 'crypto.depth'
