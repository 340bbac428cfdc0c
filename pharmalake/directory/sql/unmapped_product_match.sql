SELECT DISTINCT ON (fda_description) *
FROM similar_product_names
ORDER BY similarity DESC, product_name, product_rxcui
