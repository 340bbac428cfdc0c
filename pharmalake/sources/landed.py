"""Landed source tables, upstream of all other models."""

from pharmalake.plans.model import landed_table

rxnconso = landed_table(
    "rxnconso",
    "One name (atom) of a drug concept in one vocabulary.",
    "rxcui lat ts lui stt sui ispref rxaui saui scui sdui sab tty code str srl suppress cvf",
)
rxnrel = landed_table(
    "rxnrel",
    "One directed relation between two concepts or two atoms.",
    "rxcui1 rxaui1 stype1 rel rxcui2 rxaui2 stype2 rela rui srui sab sl dir rg suppress cvf",
)
rxnsat = landed_table(
    "rxnsat",
    "One attribute of an atom.",
    "rxcui lui sui rxaui stype code atui satui atn sab atv suppress cvf",
)
ndc_product = landed_table(
    "ndc_product",
    "One product of a package directory.",
    """productid productndc producttypename proprietaryname proprietarynamesuffix nonproprietaryname
    dosageformname routename startmarketingdate endmarketingdate marketingcategoryname applicationnumber
    labelername substancename active_numerator_strength active_ingred_unit pharm_classes deaschedule
    ndc_exclude_flag listing_record_certified_through listing""",
)
ndc_package = landed_table(
    "ndc_package",
    "One package of a package directory.",
    """productid productndc ndcpackagecode packagedescription startmarketingdate endmarketingdate
    ndc_exclude_flag sample_package listing""",
)
nadac = landed_table(
    "nadac",
    "The acquisition price of one package code in one weekly release.",
    """ndc_description ndc nadac_per_unit:decimal(12,5) effective_date:date pricing_unit pharmacy_type_indicator
    otc explanation_code classification_for_rate_setting corresponding_generic_drug_nadac_per_unit
    corresponding_generic_drug_effective_date:date as_of_date:date""",
)
recall_reports = landed_table(
    "recall_reports",
    "One recall report; `openfda` is a JSON object.",
    """recall_number status city state country classification openfda product_type event_id recalling_firm
    address_1 address_2 postal_code voluntary_mandated initial_firm_notification distribution_pattern
    product_description product_quantity reason_for_recall recall_initiation_date center_classification_date
    report_date code_info""",
)
label_documents = landed_table(
    "label_documents",
    "One version of a product label, as XML.",
    "zip_file folder xml_file xml_content",
)
api_responses = landed_table(
    "api_responses", "One answer of a web service.", "url source response"
)
scraped_pages = landed_table("scraped_pages", "One fetched web page.", "url site html")
landed_lines = landed_table(
    "landed_lines",
    "One line of a downloaded file.",
    "file_name line_no:bigint dataset line_text",
)
source_runs = landed_table(
    "source_runs",
    "One run of a load job.",
    "run_id:bigint source execution_date:timestamp state",
)

LANDED_TABLES = (
    rxnconso,
    rxnrel,
    rxnsat,
    ndc_product,
    ndc_package,
    nadac,
    recall_reports,
    label_documents,
    api_responses,
    scraped_pages,
    landed_lines,
    source_runs,
)
