import hashlib
import struct

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from pharmalake.llm.fingerprints import (
    LANES,
    add,
    aggregate_fingerprints,
    compute_fingerprint,
    fingerprint_similarity,
    subtract,
    to_hex,
    update_fingerprint,
)
from tests.builders import results
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> str:
    lane_sums = [0] * LANES
    for paragraph in filter(None, (text or "").split("\n")):
        digest = hashlib.sha256(paragraph.encode()).digest()
        for lane in range(LANES):
            lane_hash = xxhash.xxh64_digest(
                digest, xxhash.xxh64_intdigest(struct.pack("<i", lane), 42)
            )
            lane_sums[lane] += int.from_bytes(lane_hash[:2], signed=True)
    return "".join(f"{total % 2**32:08x}" for total in lane_sums)


def paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_fingerprints_match_reference_on_edge_cases_and_long_text(spark):
    texts = [*EDGE_CASE_TEXTS, paragraphs(range(3000))]
    assert results(spark, to_hex(compute_fingerprint("text")), texts) == {
        text: reference_fingerprint(text) for text in texts
    }


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    fingerprints = results(
        spark,
        to_hex(compute_fingerprint("text")),
        ["a\nb", "b\n\na\n", "a\na\nb", "a b", None, ""],
    )
    assert fingerprints["a\nb"] == fingerprints["b\n\na\n"]
    assert fingerprints[None] == fingerprints[""] == "0" * 8 * LANES
    assert len(set(fingerprints.values())) == 4


def test_incremental_update_matches_full_recompute(spark):
    updated = update_fingerprint(
        compute_fingerprint(lit("a\nb\nc\nb")),
        inserted=lit("x\ny"),
        deleted=lit("b\nc"),
    )
    assert (
        spark.range(1)
        .select(updated == compute_fingerprint(lit("y\na\nb\nx")))
        .head()[0]
    )


def test_lanes_wrap_on_overflow(spark):
    max_int, one = lit([2**31 - 1]), lit([1])
    wrapped = add(max_int, one)
    assert tuple(spark.range(1).select(wrapped, subtract(wrapped, one)).head()) == (
        [-(2**31)],
        [2**31 - 1],
    )


def test_aggregate_matches_fingerprint_of_all_paragraphs(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ["a\nb", "a\nb", None, "c"]), "lane sums"
    ).repartition(3)
    table_fingerprint = to_hex(aggregate_fingerprints(col("own")))
    fingerprinted_df = docs_df.withColumn("own", compute_fingerprint("text"))
    assert fingerprinted_df.agg(table_fingerprint).head()[0] == reference_fingerprint(
        "a\na\nb\nb\nc"
    )
    assert fingerprinted_df.limit(0).agg(table_fingerprint).head()[
        0
    ] == reference_fingerprint("")


def test_similarity_approximates_paragraph_overlap(spark):
    texts = {
        overlap: paragraphs(range(100 - overlap, 200 - overlap))
        for overlap in (100, 90, 50, 0)
    }
    scores = results(
        spark,
        fingerprint_similarity(
            compute_fingerprint("text"), compute_fingerprint(lit(texts[100]))
        ),
        [*texts.values(), ""],
    )
    assert (scores[texts[100]], scores[""]) == (1, 0)
    assert [scores[texts[overlap]] for overlap in (90, 50, 0)] == pytest.approx(
        [0.9, 0.5, 0], abs=0.25
    )
    assert results(
        spark,
        fingerprint_similarity(
            compute_fingerprint("text"), compute_fingerprint(lit(""))
        ),
        [None],
    ) == {None: 1}


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, tiny_dir):
    plan = get_physical_plan(
        spark.read.parquet(f"{tiny_dir}/documents.parquet").select(
            compute_fingerprint("text")
        )
    )
    assert "Python" not in plan and "Exchange" not in plan
