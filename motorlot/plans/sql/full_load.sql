-- uses: range_first warehouse
SELECT * FROM fact
