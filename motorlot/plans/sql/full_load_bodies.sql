-- uses: range_first warehouse
SELECT * FROM bodies
