"""Models for the package NDCs declared and printed on labels, and for package panel images."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, concat, count, explode, lit, regexp_replace, when

from pharmalake.functions.lists import explode_with_position
from pharmalake.functions.ndc import ndc11
from pharmalake.functions.text import extract_all_matches
from pharmalake.labels.documents import LABEL_SITE, label_url, labels
from pharmalake.operators.joins import join_lookup, union_all
from pharmalake.plans.model import intermediate, mart, staging

# NDC formats in panel text (with hyphens or en dashes) and in image file names.
PRINTED_NDC_PATTERN = (
    r"[0-9]{4,5}\s*+[-–]\s*+[0-9]{3,6}\s*+[-–]\s*+[0-9]{1,2}|[0-9]{10,11}"
)
FILE_NAME_NDC_PATTERN = "[0-9]{4,5}-[0-9]{3,6}(?:-[0-9]{1,2})?|[0-9]{10,11}"

LABEL_KEY = ("zip_file", "set_id")
PANEL_KEY = (*LABEL_KEY, "panel_no")


@staging(labels)
def label_ndcs(labels: DataFrame) -> DataFrame:
    """Return the package NDCs declared by each label, numbered in document order."""
    declared = explode_with_position(labels, "ndcs", "ndc_no", "ndc")
    return declared.select(*LABEL_KEY, "ndc_no", "ndc", ndc11("ndc").alias("ndc11"))


@staging(labels)
def label_panels(labels: DataFrame) -> DataFrame:
    """Return one row per package panel, with its text and images."""
    return explode_with_position(labels, "panels", "panel_no", "panel").select(
        *PANEL_KEY, "panel.*"
    )


@staging(label_panels)
def label_panel_images(panels: DataFrame) -> DataFrame:
    """Return the images of each package panel, numbered by position."""
    images = explode_with_position(panels, "pictures", "image_no", "picture")
    return images.select(*PANEL_KEY, "section_id", "image_no", "picture.*")


@intermediate(label_panels, label_ndcs)
def label_panel_ndcs(panels: DataFrame, declared: DataFrame) -> DataFrame:
    """Extract the NDCs printed on each panel. Those declared by any label are `valid` and numbered in `valid_no`."""
    mentions = explode_with_position(
        panels,
        extract_all_matches("text", PRINTED_NDC_PATTERN),
        "mention_no",
        "printed",
    ).select(
        *PANEL_KEY, "mention_no", regexp_replace("printed", "[^0-9]+", "-").alias("ndc")
    )
    known_ndcs = declared.select("ndc").distinct().withColumn("known", lit(True))
    is_valid = col("known").isNotNull()
    running_valid_count = count("known").over(
        Window.partitionBy(*PANEL_KEY).orderBy("mention_no")
    )
    return join_lookup(mentions, known_ndcs, "ndc").select(
        *mentions.columns,
        is_valid.alias("valid"),
        when(is_valid, running_valid_count.cast("int")).alias("valid_no"),
    )


@mart(label_panel_images, label_panel_ndcs, label_ndcs)
def ndc_label_images(
    images: DataFrame, printed: DataFrame, declared: DataFrame
) -> DataFrame:
    """Match package NDCs to label images by position on the panel or by image file name."""
    by_position = images.join(
        printed.withColumnRenamed("valid_no", "image_no"), [*PANEL_KEY, "image_no"]
    )
    # Images and NDCs repeat across the versions of a label set, so deduplicate both sides before the join.
    file_name_ndcs = (
        images.select(
            "set_id",
            "image",
            explode(extract_all_matches("image", FILE_NAME_NDC_PATTERN)).alias("code"),
        )
        .select("set_id", "image", ndc11("code").alias("ndc11"))
        .distinct()
    )
    by_name = file_name_ndcs.join(
        declared.select("set_id", "ndc", "ndc11").distinct(), ["set_id", "ndc11"]
    )
    matches = union_all(
        df.select("set_id", "ndc", "image") for df in (by_position, by_name)
    ).distinct()
    return matches.select(
        "set_id",
        "ndc",
        ndc11("ndc").alias("ndc11"),
        col("image").alias("image_file"),
        concat(
            lit(f"{LABEL_SITE}/image.cfm?name="), "image", lit("&setid="), "set_id"
        ).alias("image_url"),
        label_url("set_id").alias("label_url"),
    )
