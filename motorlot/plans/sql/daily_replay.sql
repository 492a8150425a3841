-- uses: range warehouse
SELECT * FROM fact
