-- uses: silver_demographics
SELECT * FROM silver_demographics
