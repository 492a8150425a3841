-- uses: range_second warehouse
SELECT * FROM fact
