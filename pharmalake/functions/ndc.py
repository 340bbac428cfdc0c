"""National Drug Code (NDC) format detection, 11-digit normalization and GTIN conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    lpad,
    pmod,
    regexp_replace,
    substring,
    substring_index,
    translate,
    when,
)

from pharmalake.functions.text import as_column, decode, piece

# NDC formats mapped to the widths of their dash-separated segments.
FORMATS = {
    "10 Digit": (10,),
    "11 Digit": (11,),
    "4-4-2": (4, 4, 2),
    "5-3-2": (5, 3, 2),
    "5-4-1": (5, 4, 1),
    "5-4-2": (5, 4, 2),
    "5-5": (5, 5),
    "4-6": (4, 6),
}
SEGMENT_WIDTHS = FORMATS["5-4-2"]
SEGMENTED_FORMATS = tuple(
    name for name, widths in FORMATS.items() if len(widths) == len(SEGMENT_WIDTHS)
)

# Indicator digit 0 (no packaging level), followed by the GS1 prefix for US drug codes.
GTIN_PREFIX = "003"


def matches_ndc_format(code: Column | str, *formats: str) -> Column:
    patterns = (
        "-".join(f"[0-9]{{{width}}}" for width in FORMATS[name]) for name in formats
    )
    return as_column(code).rlike(rf"\A(?:{'|'.join(patterns)})\z")


def detect_ndc_format(code: Column | str) -> Column:
    """Return the NDC's format name, or 'Unknown' for null or unrecognized input."""
    formats_by_mask = {
        "-".join("0" * width for width in widths): name
        for name, widths in FORMATS.items()
    }
    return decode(translate(code, "123456789", "0" * 9), formats_by_mask, "Unknown")


def ndc11(code: Column | str) -> Column:
    """Normalize an NDC to 11 digits. Return null if the segment to zero-pad cannot be determined."""
    code = as_column(code)
    segments = (
        substring_index(substring_index(code, "-", n), "-", -1) for n in (1, 2, 3)
    )
    padded = concat(
        *(lpad(segment, width, "0") for segment, width in zip(segments, SEGMENT_WIDTHS))
    )
    return when(matches_ndc_format(code, "11 Digit"), code).when(
        matches_ndc_format(code, *SEGMENTED_FORMATS), padded
    )


def ndc9(normalized_ndc: Column | str) -> Column:
    """Extract the labeler and product segments of an 11-digit NDC."""
    return substring(normalized_ndc, 1, 9)


def product_ndc9(dashed_product_code: Column | str) -> Column:
    """Normalize a 'labeler-product' code to 9 digits."""
    labeler = piece(dashed_product_code, "-", 1)
    product = piece(dashed_product_code, "-", 2)
    return concat(lpad(labeler, 5, "0"), lpad(product, 4, "0"))


def format_ndc11(normalized_ndc: Column | str, target_format: str) -> Column:
    """Convert an 11-digit NDC to `target_format`. Return null if the conversion would not round-trip."""
    if target_format not in FORMATS:
        raise ValueError(
            f"unknown NDC format {target_format!r}; choose from {', '.join(FORMATS)}"
        )
    code = as_column(normalized_ndc)
    if target_format == "11 Digit":
        return code
    if target_format not in SEGMENTED_FORMATS:
        return lit(None).cast("string")
    segments = (
        "0" * (full_width - width) + f"(.{{{width}}})"
        for full_width, width in zip(SEGMENT_WIDTHS, FORMATS[target_format])
    )
    pattern = rf"\A{''.join(segments)}\z"
    return when(code.rlike(pattern), regexp_replace(code, pattern, "$1-$2-$3"))


def gtin14(ndc10: Column | str) -> Column:
    """Build a GTIN-14 from '003', an undashed 10-digit NDC and a check digit. Return null for other input."""
    body = concat(lit(GTIN_PREFIX), ndc10)
    digits = [
        *map(int, GTIN_PREFIX),
        *(F.ascii(substring(ndc10, n, 1)) - ord("0") for n in range(1, 11)),
    ]
    weighted_sum = 3 * sum(digits[0::2]) + sum(digits[1::2])
    return when(
        matches_ndc_format(ndc10, "10 Digit"),
        concat(body, pmod(-weighted_sum, lit(10)).cast("string")),
    )


def gs1_company_prefix(code: Column | str) -> Column:
    return concat(lit("03"), substring_index(code, "-", 1))
