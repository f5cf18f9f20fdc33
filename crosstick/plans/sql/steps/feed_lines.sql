-- Every message of the mixed feed with its text, and that text again as j if it is a JSON object.
SELECT *, if(json_valid(line) AND regexp_matches(line, '^\s*\{'), line, NULL) AS j
FROM (SELECT *, try(decode(payload)) AS line FROM event_feed)
