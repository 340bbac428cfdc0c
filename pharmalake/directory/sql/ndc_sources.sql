SELECT d.ndc,
       EXISTS (FROM ndc_history h WHERE h.ndc = d.ndc)::INT AS rxnorm_historical_ndcs,
       EXISTS (FROM ndc_to_product n WHERE n.ndc = d.ndc)::INT AS rxnorm_ndcs,
       EXISTS (FROM listed_packages WHERE ndc11 = d.ndc AND listing = 'finished')::INT AS fda_ndc_ndcs,
       EXISTS (FROM listed_packages WHERE ndc11 = d.ndc AND listing = 'excluded')::INT AS fda_excluded_ndcs,
       EXISTS (FROM listed_packages WHERE ndc11 = d.ndc AND listing = 'unfinished')::INT AS fda_unfinished_ndcs
FROM ndc_descriptions d
