-- uses: clean
SELECT * FROM capped
