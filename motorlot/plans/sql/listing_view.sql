-- uses: view
SELECT * FROM lview
