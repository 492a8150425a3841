-- uses: warehouse
SELECT * FROM bodies
