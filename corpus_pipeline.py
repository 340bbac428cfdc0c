"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage reads the full output of the previous one and is materialized before the next starts, so losing an
executor only reruns tasks from a single stage. Every stage except the last returns the `documents` columns and
drops any others. Empty input produces empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pharmalake.llm.expressions import is_held_out
from pharmalake.llm.language import fit_language_model
from pharmalake.llm.mixing import (
    resample_and_shuffle,
    compute_sampling_rates,
    temperature_weights,
)
from pharmalake.llm.near_duplicates import drop_near_duplicates
from pharmalake.llm.packing import tokenize_and_split, assign_pieces_to_sequences
from pharmalake.llm.queries import (
    END_ID,
    MIXING_TEMPERATURE,
    SEQUENCE_LENGTH,
    TOKENIZER_FILE,
    TOXICITY_THRESHOLD,
    read_table,
)
from pharmalake.llm.tokens import fit_encoder, load_tokenizer
from pharmalake.llm.toxicity import fit_toxicity
from pharmalake.session import build_session
from pharmalake.storage.scratch import materialize, temporary_tables

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5
ID_BYTES = 2


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on `labels`.

    Null text is scored as an empty string. If there are no labels, all documents are kept.
    """
    model = fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return (
        model.score(docs)
        .filter(col("score") < TOXICITY_THRESHOLD)
        .select(*DOCUMENT_COLUMNS)
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the corpus languages, including those with null text or no letters.

    The language is detected from the text, so `lang` may be null and is passed through unchanged.
    """
    model = fit_language_model(docs.filter(~is_held_out()))
    return docs.filter(model.identify(col("text")).score >= MIN_LANGUAGE_SCORE).select(
        *DOCUMENT_COLUMNS
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the first document in each cluster.

    Documents are linked at 80% five-word shingle similarity. Documents with no words are always kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, rebalancing sources with temperature sampling.

    Upsampled documents appear as duplicate rows. A null source is treated as its own group.
    """
    return resample_and_shuffle(
        docs, compute_sampling_rates(docs, temperature_weights(MIXING_TEMPERATURE))
    ).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, split them into pieces and pack the pieces into sequences.

    Each piece has 16-bit token `ids`, a `sequence_id` and an `offset`. A row with no text yields only the end token.
    """
    encoder = fit_encoder(docs, load_tokenizer(TOKENIZER_FILE))
    return assign_pieces_to_sequences(
        tokenize_and_split(docs, encoder, SEQUENCE_LENGTH, END_ID, ID_BYTES),
        SEQUENCE_LENGTH,
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unidentified),
    ("near_duplicates", drop_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    The result is materialized in the shared directory, and intermediate tables are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with temporary_tables(spark) as materialize_temp:
        for _, stage in intermediate_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the packed pieces, as Parquet")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data).write.parquet(
        arguments.output
    )
