-- uses: clean
SELECT * FROM modelled
