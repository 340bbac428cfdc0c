-- Every package with the columns of its products and the description that they give it.
SELECT k.listing, ndc11_of(k.ndcpackagecode) AS ndc11, p.applicationnumber, p.labelername,
       p.startmarketingdate AS product_startmarketingdate, k.startmarketingdate AS package_startmarketingdate,
       trim(concat(
           nonproprietaryname, ' ', active_numerator_strength, ' ', active_ingred_unit, ' ', lower(dosageformname),
           CASE WHEN k.listing <> 'unfinished'
                THEN ' [' || proprietaryname || coalesce(' ' || proprietarynamesuffix, '') || ']' END
       ), ' ') AS fda_description
FROM ndc_package k
LEFT JOIN ndc_product p ON p.listing = k.listing AND p.productid = k.productid
