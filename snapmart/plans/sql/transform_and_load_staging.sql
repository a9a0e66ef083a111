SELECT * FROM staging
