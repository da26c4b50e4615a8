-- Fact rows with each core product's lower-cased status in a column of its own.
SELECT
    *,
    if(product_name = 'RSLC', lower(product_status), NULL) AS rslc,
    if(product_name = 'GSLC', lower(product_status), NULL) AS gslc,
    if(product_name = 'GCOV', lower(product_status), NULL) AS gcov
FROM {{fact_build}}
