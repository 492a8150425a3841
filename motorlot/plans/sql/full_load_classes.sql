-- uses: range_first warehouse
SELECT * FROM classes
