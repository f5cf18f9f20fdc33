-- uses: screened_responses
SELECT response_id, venue, endpoint, reason FROM screened_responses WHERE reason IS NOT NULL
