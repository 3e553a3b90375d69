-- uses: clean_calls
SELECT * FROM clean_calls
