"""Near-duplicate detection using SuperMinHash LSH banding, exact verification and union-find.

1. Compute band keys and a digest of each shingle set in one pass. Identical sets are collapsed to one document.
2. Bucket documents by band key and compare each only with its bucket's hub, which resolves groups of copies in
   linear time.
3. Two members may be similar even if neither matches the hub. A prefix filter on rare shingles prunes most such
   candidates, such as those that only share boilerplate. The remaining pairs are compared in tiles.

Bucket sizes are not capped, so the groups match those from an all-pairs comparison within every bucket.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    lit,
    row_number,
    struct,
    xxhash64,
)

from pharmalake.llm.arrays import (
    splitmix64,
    reduce_per_row,
    configure_arrow_batch_size,
    make_text_udf,
)
from pharmalake.llm.components import connected_components
from pharmalake.llm.superminhash import (
    band_keys,
    choose_band_width,
    shingle_sets,
    compute_signatures,
)
from pharmalake.llm.verification import SimilarityConfig, confirm
from pharmalake.session import enable_skew_handling
from pharmalake.storage.scratch import CheckpointFn, materialize, temporary_tables


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the connected component's smallest id) and `kept` for each row.

    Texts that are null or have no words never match. Rows that share an id count as one document, with the edges
    of all its texts. A row with a null id has no edges and is kept with a null component. Columns other than
    `doc_id` and `text` are ignored.
    """
    enable_skew_handling(docs.sparkSession)
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long").alias("id"), "text")
    with temporary_tables(docs.sparkSession) as keep:
        sketches = keep(
            texts.select("id", _minhash_sketch(config).alias("sketch")).select(
                "id", "sketch.*"
            )
        )
        valid_sketches = sketches.filter(
            col("id").isNotNull() & (col("n_shingles") > 0)
        )
        # Equal digests imply equal sets, so the shingle count and bands can come from any duplicate.
        sketch_aggs = (first(name).alias(name) for name in ("n_shingles", "bands"))
        unique_sketches = keep(
            valid_sketches.groupBy("digest").agg(
                F.min("id").alias("id"), count("*").alias("copies"), *sketch_aggs
            )
        )
        duplicate_digests = unique_sketches.filter(col("copies") > 1).select(
            "digest", col("id").alias("other")
        )
        exact_edges = keep(
            valid_sketches.join(duplicate_digests, "digest").select("id", "other")
        )

        components = connected_components(
            exact_edges.union(
                _find_near_duplicate_edges(unique_sketches, texts, config, keep)
            ),
            keep,
        )
        component_id = coalesce("component", "id")
        return materialize(
            sketches.join(components, "id", "left").select(
                col("id").alias("doc_id"),
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each group, preserving all columns and removing duplicate rows.

    Only rows that share an id are deduplicated by text. The id lists are materialized so Spark knows their size:
    it uses a broadcast join when a list is small, and otherwise shuffles the texts by id.
    """
    groups = find_near_duplicate_groups(docs, config)
    id_stats = groups.groupBy("doc_id").agg(
        bool_and("kept").alias("kept"), count("*").alias("rows")
    )
    duplicate_ids = materialize(
        id_stats.filter(~col("kept") | (col("rows") > 1)).drop("rows")
    )
    retained_duplicate_ids = materialize(duplicate_ids.filter("kept"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), how)

    return filter_by_ids(duplicate_ids, "anti").union(
        filter_by_ids(retained_duplicate_ids, "semi").dropDuplicates(["doc_id", "text"])
    )


def _minhash_sketch(config: SimilarityConfig) -> Column:
    band_width = choose_band_width(
        config.percent / 100, config.signature_size, config.max_miss
    )

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, config.shingle_words)
        keys = band_keys(
            compute_signatures(shingles, offsets, config.signature_size), band_width
        ).view(np.int64)
        digest_halves = np.column_stack(
            [
                reduce_per_row(np.add, splitmix64(values), offsets)
                for values in (shingles, ~shingles)
            ]
        )
        digests = pa.array([digest.tobytes() for digest in digest_halves], pa.binary())
        bands = pa.ListArray.from_arrays(
            np.arange(0, keys.size + 1, keys.shape[1], np.int32), keys.ravel()
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), digests, bands], ["n_shingles", "digest", "bands"]
        )

    return make_text_udf(
        compute_sketches, "n_shingles long, digest binary, bands array<long>"
    )("text")


def _find_near_duplicate_edges(
    sketches: DataFrame,
    all_texts: DataFrame,
    config: SimilarityConfig,
    keep: CheckpointFn,
) -> DataFrame:
    """Return verified edges that connect all similar documents sharing an LSH bucket."""
    doc_buckets = sketches.select("id", "n_shingles", explode("bands").alias("bucket"))
    shared_buckets = keep(
        doc_buckets.groupBy("bucket")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    # The original of a set of copies has the most common key in every band, so it has the most neighbours.
    num_neighbours = F.sum(col("size") - 1).over(Window.partitionBy("id"))
    members = keep(
        doc_buckets.join(shared_buckets, "bucket").withColumn(
            "neighbours", num_neighbours
        )
    )
    hubs = keep(
        members.groupBy("bucket").agg(F.max(struct("neighbours", "id")).id.alias("hub"))
    )
    members = members.join(hubs, "bucket").withColumn("is_hub", col("id") == col("hub"))
    texts = keep(all_texts.join(members.select("id"), "id", "semi").distinct())

    hub_cells = members.select(
        col("hub").alias("cell"), "id", "n_shingles", col("is_hub").alias("is_probe")
    )
    hub_edges = confirm(hub_cells.distinct(), texts, config, keep)

    non_hubs = members.filter(~col("is_hub") & (col("size") > 2))
    non_hubs = non_hubs.join(connected_components(hub_edges, keep), "id", "left")
    non_hubs = keep(
        non_hubs.select(
            "bucket", "id", "n_shingles", coalesce("component", "id").alias("group")
        )
    )
    unresolved_members = non_hubs.join(
        _find_multi_group_keys(non_hubs, "bucket", keep), "bucket"
    )
    candidate_clusters = _cluster_by_prefix_filter(
        unresolved_members.drop("bucket").distinct().join(texts, "id"), config, keep
    )
    cells = keep(
        non_hubs.join(candidate_clusters, "id").withColumn(
            "cell", xxhash64("bucket", "component")
        )
    )
    return hub_edges.union(
        confirm(_assign_probes_and_targets(cells, keep), texts, config, keep)
    )


def _find_multi_group_keys(
    df: DataFrame, key: str, keep: CheckpointFn, *extra_aggs: Column
) -> DataFrame:
    """Return the values of `key` that span more than one group, with any extra aggregates."""
    has_multiple_groups = (F.min("group") < F.max("group")).alias("several")
    return keep(
        df.groupBy(key)
        .agg(has_multiple_groups, *extra_aggs)
        .filter("several")
        .drop("several")
    )


def _cluster_by_prefix_filter(
    docs: DataFrame, config: SimilarityConfig, keep: CheckpointFn
) -> DataFrame:
    """Cluster documents so that similar ones from different groups share a component. Most are filtered out.

    With shingles ordered from rare to common, the first one two documents share bounds their overlap by each
    document's remaining shingle count, `left`. An edge requires `left` to reach `percent` of both the document's
    own set and its union with the smallest set that has this shingle in its prefix. Shingles found in only one
    group cannot be shared across groups and are ignored.
    """

    def extract_shingles(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, config.shingle_words)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), shingles.view(np.int64)
        )

    shingles = make_text_udf(extract_shingles, "array<long>")("text")
    doc_shingles = keep(
        docs.select("id", "group", "n_shingles", shingles.alias("shingle"))
    )
    postings = doc_shingles.withColumn("shingle", explode("shingle"))
    frequencies = _find_multi_group_keys(
        postings, "shingle", keep, count("*").alias("frequency")
    )

    threshold_pct = config.percent
    set_size = col("n_shingles")
    max_overlap = col("left")
    frequency_window = Window.partitionBy("id").orderBy(desc("frequency"), "shingle")
    ranked_postings = postings.join(frequencies, "shingle").withColumn(
        "left", row_number().over(frequency_window).cast("long")
    )
    prefixes = keep(
        ranked_postings.filter(100 * max_overlap >= threshold_pct * set_size)
    )
    shingle_aggs = (F.min(set_size).alias("smallest"), F.min("id").alias("other"))
    shared_shingles = _find_multi_group_keys(prefixes, "shingle", keep, *shingle_aggs)
    candidates = prefixes.join(shared_shingles, "shingle").filter(
        100 * max_overlap >= threshold_pct * (set_size + col("smallest") - max_overlap)
    )
    return connected_components(keep(candidates.select("id", "other").distinct()), keep)


def _assign_probes_and_targets(cells: DataFrame, keep: CheckpointFn) -> DataFrame:
    """Mark all members of multi-group cells as targets, and those outside the largest group as probes too."""
    largest_group = F.max(struct("count", "group")).group.alias("largest")
    multi_group_cells = _find_multi_group_keys(
        cells.groupBy("cell", "group").count(), "cell", keep, largest_group
    )
    probe_flags = array_distinct(array(lit(False), col("group") != col("largest")))
    return cells.join(multi_group_cells, "cell").select(
        "cell", "id", "n_shingles", explode(probe_flags).alias("is_probe")
    )
