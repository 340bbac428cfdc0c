"""Queries that run each corpus operator with its production settings on the tables in a data directory.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic) and `pages`
(page_id, url), each stored as `<name>.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length

from pharmalake.functions.text import null_to_empty
from pharmalake.llm import quality
from pharmalake.llm.expressions import is_held_out
from pharmalake.llm.language import fit_language_model
from pharmalake.llm.mixing import (
    resample_and_shuffle,
    compute_sampling_rates,
    temperature_weights,
)
from pharmalake.llm.near_duplicates import find_near_duplicate_groups
from pharmalake.llm.packing import tokenize_and_split, assign_pieces_to_sequences
from pharmalake.llm.tokens import fit_encoder, load_tokenizer
from pharmalake.llm.toxicity import fit_toxicity
from pharmalake.llm.urls import (
    ALLOW,
    BLOCK,
    index_rules,
    match_urls,
    compile_pattern_rules,
    compile_site_rules,
)
from pharmalake.llm.verification import SimilarityConfig
from pharmalake.sources.constants import constant_rows

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH, END_ID = 2048, 1
TOXICITY_THRESHOLD = 0.3
MIXING_TEMPERATURE = 2.0

SITE_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
# Pages with no useful training text: accounts, shopping, search results, ads, gambling and downloads.
BLOCKED_PATTERNS = """/login^ /signup^ /wp-admin/ /cart^ /checkout^ /search?*q= ^sessionid= ^replytocom= /ads/
    ^adserver^ ^casino^ ^porn^ /download/*.exe^ /download/*.apk^""".split()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the holdout set."""
    docs_df = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs_df.filter(~is_held_out()))
    predictions_df = docs_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.identify(col("text")).alias("found"),
    )
    return predictions_df.select("doc_id", "held_out", "found.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using per-language cutoffs calibrated on labelled data."""
    metrics_df = quality.compute_quality_metrics(
        read_table(spark, data_dir, "documents")
    )
    labels_df = read_table(spark, data_dir, "labels").select(
        "doc_id", (col("quality") == 1).alias("good")
    )
    verdicts_df = quality.apply_cutoffs(
        metrics_df, quality.calibrate_cutoffs(metrics_df.join(labels_df, "doc_id"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return verdicts_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules", "guaranteed"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum replacing its ids."""
    docs_df = read_table(spark, data_dir, "documents")
    encoder = fit_encoder(docs_df, load_tokenizer(TOKENIZER_FILE, tokenizer_dir))
    pieces_df = tokenize_and_split(docs_df, encoder, SEQUENCE_LENGTH, END_ID)
    checksummed_df = pieces_df.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_pieces_to_sequences(checksummed_df, SEQUENCE_LENGTH)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    docs_df = read_table(spark, data_dir, "documents")
    encoder = fit_encoder(docs_df, load_tokenizer(TOKENIZER_FILE, tokenizer_dir))
    n_bytes = octet_length(null_to_empty("text")).cast("long")
    counts_df = docs_df.select(
        "doc_id", n_bytes.alias("n_bytes"), encoder.count("text").alias("n_tokens")
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > SEQUENCE_LENGTH)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on the labels outside the holdout set."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(
        docs_df, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return model.score(docs_df).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict for each page's URL, along with the matching rule."""
    pages_df = read_table(spark, data_dir, "pages")
    sites_df = constant_rows(
        spark, SITE_RULES, "verdict string, host string, path string"
    )
    patterns_df = constant_rows(
        spark,
        [(BLOCK, pattern) for pattern in BLOCKED_PATTERNS],
        "verdict string, pattern string",
    )
    return match_urls(
        pages_df,
        index_rules(
            compile_site_rules(sites_df).union(compile_pattern_rules(patterns_df)),
            pages_df,
        ),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch where each source's share of bytes is proportional to the square root of its size."""
    docs_df = read_table(spark, data_dir, "documents")
    return resample_and_shuffle(
        docs_df,
        compute_sampling_rates(docs_df, temperature_weights(MIXING_TEMPERATURE)),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 85% Jaccard similarity on three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, percent=85),
    )
