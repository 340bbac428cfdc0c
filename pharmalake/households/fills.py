"""Parse the fixed-width MEPS files of prescription fills and medical conditions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pharmalake.functions.lists import null_to_empty_array, collect_sorted_set
from pharmalake.operators.joins import join_lookup
from pharmalake.plans.model import raw, staging
from pharmalake.sources.delimited import names
from pharmalake.sources.fixed_width import parse_field_widths, parse_fixed_width
from pharmalake.sources.landed import landed_lines

PERSON_ID_COLUMN = "dupersid"
LINE_KEY = ("file_name", "line_no")
MAIN_FIELDS = names(
    "rxrecidx rxname rxdrgnam rxndc rxquanty rxdaysup rxxp18x perwt18f varstr varpsu"
)

# Published layouts of the 2018 files, as field:width pairs.
FILL_FIELDS = parse_field_widths(
    """duid:7 pid:3 dupersid:10 drugidx:13 rxrecidx:19 linkidx:16 panel:2 purchrd:1 rxbegmm:3 rxbegyrx:4
    rxname:50 rxdrgnam:60 rxndc:11 rxquanty:7 rxform:50 rxfrmunt:50 rxstreng:50 rxstrunt:50 rxdaysup:3
    phartp1:3 phartp2:2 phartp3:2 phartp4:2 phartp5:2 phartp6:2 phartp7:2 phartp8:2 phartp9:2
    rxflg:1 impflag:1 pcimpflg:1 diabequip:1 inpcflg:1 pregcat:3
    tc1:3 tc1s1:3 tc1s1_1:3 tc1s1_2:3 tc1s2:3 tc1s2_1:3 tc1s3:2 tc1s3_1:2
    tc2:3 tc2s1:3 tc2s1_1:3 tc2s1_2:3 tc2s2:3 tc3:3 tc3s1:3 tc3s1_1:3
    rxsf18x:8 rxmr18x:8 rxmd18x:8 rxpv18x:8 rxva18x:8 rxtr18x:7 rxof18x:7 rxsl18x:7 rxwc18x:7
    rxot18x:8 rxor18x:8 rxou18x:7 rxxp18x:8 perwt18f:12 varstr:4 varpsu:*"""
)
CONDITION_FIELDS = parse_field_widths(
    """duid:7 pid:3 dupersid:10 condn:3 condidx:13 panel:2 condrn:1 agediag:3
    crnd1:2 crnd2:2 crnd3:1 crnd4:2 crnd5:2 injury:1 accdnwrk:3 icd10cdx:3 ccsr1x:6 ccsr2x:6 ccsr3x:6
    hhnum:2 ipnum:2 opnum:3 obnum:3 ernum:2 rxnum:2 perwt18f:12 varstr:4 varpsu:1"""
)


@raw(landed_lines)
def meps_medicines(lines: DataFrame) -> DataFrame:
    """One row per person and prescription fill."""
    return parse_fixed_width(
        lines.filter(col("dataset") == "meps_medicines"), FILL_FIELDS, keep=LINE_KEY
    )


@raw(landed_lines)
def meps_conditions(lines: DataFrame) -> DataFrame:
    """One row per person and medical condition."""
    return parse_fixed_width(
        lines.filter(col("dataset") == "meps_conditions"),
        CONDITION_FIELDS,
        keep=LINE_KEY,
    )


@staging(meps_medicines, meps_conditions)
def fills_with_conditions(fills: DataFrame, conditions: DataFrame) -> DataFrame:
    """Each fill's main fields with the person's distinct three-character ICD-10 diagnosis codes."""
    diagnoses = conditions.groupBy(PERSON_ID_COLUMN).agg(
        collect_sorted_set("icd10cdx").alias("codes")
    )
    return join_lookup(fills, diagnoses, PERSON_ID_COLUMN).select(
        *LINE_KEY,
        PERSON_ID_COLUMN,
        *MAIN_FIELDS,
        null_to_empty_array("codes").alias("condition_codes")
    )
