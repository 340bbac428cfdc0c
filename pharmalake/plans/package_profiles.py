"""Analyst-style SQL query that combines warehouse tables, referenced by name, into a profile of each package NDC."""

from pharmalake.classification.atc import product_atc_classes
from pharmalake.directory.descriptions import ndc_descriptions
from pharmalake.directory.packages import gtins
from pharmalake.directory.packaging import pack_size
from pharmalake.pricing.history import price_history
from pharmalake.safety.recalls import recall_ndcs
from pharmalake.safety.shortages import shortage_items

# Tables to materialize before running the query; `shortage_ndcs` is a view over `shortage_items`.
PROFILED_TABLES = (
    ndc_descriptions,
    product_atc_classes,
    gtins,
    pack_size,
    price_history,
    recall_ndcs,
    shortage_items,
)

# Union the per-NDC facts and aggregate once instead of joining each table. The `classes` join key is
# rebuilt because of skew (see `join_lookup`): one product can account for a large share of the NDCs.
PACKAGE_PROFILES_SQL = """
WITH facts AS (
    SELECT ndc11 AS ndc, gtin14, NULL AS quantity, NULL AS recall, NULL AS price, false AS affected FROM gtins
    UNION ALL SELECT ndc11, NULL, total_product, NULL, NULL, false FROM pack_size
    UNION ALL SELECT DISTINCT ndc11, NULL, NULL, recall_number, NULL, false FROM recall_ndcs
    UNION ALL SELECT ndc, NULL, NULL, NULL, nadac_per_unit, false FROM price_history WHERE is_last_price
    UNION ALL SELECT ndc_11, NULL, NULL, NULL, NULL, true FROM shortage_ndcs WHERE ndc_type = 'affected'
), packages AS (
    SELECT ndc, min(gtin14) AS gtin14, max(quantity) AS pack_quantity, count(recall) AS recalls,
           max(price) AS nadac_per_unit, bool_or(affected) AS in_shortage
    FROM facts
    GROUP BY ndc
), classes AS (
    SELECT coalesce(rxcui, '') AS rxcui, sort_array(collect_set(atc_4_code)) AS atc_4_codes
    FROM product_atc_classes
    WHERE rxcui IS NOT NULL
    GROUP BY product_atc_classes.rxcui
)
SELECT ndc, rxcui, rxnorm_description, fda_description, coalesce(atc_4_codes, array()) AS atc_4_codes, gtin14,
       pack_quantity, coalesce(recalls, 0) AS recalls, nadac_per_unit, coalesce(in_shortage, false) AS in_shortage
FROM ndc_descriptions
LEFT JOIN packages USING (ndc)
LEFT JOIN classes USING (rxcui)
"""
