-- uses: warehouse
SELECT * FROM classes
