"""Near-duplicate document detection using MinHash LSH, odd sketches and full shingle sets.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Representatives that share an LSH bucket are candidates. Only their texts are read again.
3. Candidates are partitioned into blocks of bounded size, co-locating those with shared neighbours.
4. In a large bucket, every block is compared with one anchor document, which connects most of a
   large group in linear time. The `circle` column holds the connected component found so far.
5. Within each bucket, odd sketches are compared per tile to find likely links between components.
6. The documents involved form one comparison group (the `meeting` column) per pair of blocks,
   where the links are verified on full shingle sets.

No step emits all pairs of a group or caps the size of a bucket.
"""

import functools
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from skylag.llm.comparisons import compare_sets, compare_sketches
from skylag.llm.components import connected_components
from skylag.llm.corpus import to_utf8_bytes, select_texts
from skylag.llm.odd_sketch import SimilarityConfig
from skylag.llm.row_keys import RowKeys
from skylag.llm.tasks import Batches, Columns, make_batch_udf, map_batches, map_groups
from skylag.operators.joins import lookup_join, salted_join
from skylag.scratch import (
    Materialized,
    compact_partitions,
    materialize,
    materialize_to_parquet,
)
from skylag.session import get_shuffle_partitions

# Approximate maximum documents per block. Text is limited to about `BLOCK_ROWS * _DOCUMENT_BYTES`.
BLOCK_ROWS = 1024
_DOCUMENT_BYTES = 4096

# With few candidates, blocks shrink down to this size to spread the work across all tasks.
_MIN_BLOCK_ROWS = 128

# Comparing up to this many pairs is cheaper than shuffling their documents again.
_SMALL_POOL_PAIRS = 4096


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count and, if it can be linked, `fingerprint` and `buckets`."""

    def compute_batch_signatures(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            shingle_counts, fingerprints, buckets = [], [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                shingles = similarity.shingles(text.as_py())
                is_eligible = doc_id.is_valid and shingles.size
                shingle_counts.append(len(shingles))
                fingerprints.append(
                    xxhash.xxh3_128_digest(shingles) if is_eligible else None
                )
                buckets.append(similarity.band_keys(shingles) if is_eligible else None)
            yield batch["doc_id"], batch[
                "given_id"
            ], shingle_counts, fingerprints, buckets

    schema = (
        "doc_id bigint, given_id bigint, "
        "n_shingles bigint, fingerprint binary, buckets array<bigint>"
    )
    return materialize_to_parquet(map_batches(texts, compute_batch_signatures, schema))


def _with_representative_ids(signatures: DataFrame) -> DataFrame:
    """Add `node`, the smallest id among documents with the same shingle set."""
    by_fingerprint = signatures.dropna(subset=["fingerprint"]).groupBy("fingerprint")
    duplicates = by_fingerprint.agg(
        F.min("doc_id").alias("node"), F.max("doc_id").alias("last")
    )
    duplicates = materialize(
        compact_partitions(duplicates.where("node < last").drop("last"))
    )
    joined = lookup_join(signatures, duplicates, ["fingerprint"], "left")
    return joined.withColumn("node", coalesce("node", "doc_id"))


def _build_candidate_neighbourhoods(
    signatures: DataFrame, crowd_rows: int
) -> DataFrame:
    """Return `pools`, `crowds`, `home` and `centrality` for each candidate.

    `pools` lists the candidate pools it is compared in. Buckets with the same smallest member are
    merged into one pool if that yields fewer pairs, so a group of near duplicates is compared once
    rather than once per band. `crowds` lists its buckets with more than `crowd_rows` members,
    `home` is the smallest id in any of its buckets, and `centrality` is their total size.
    """
    size, bucket = col("size"), col("bucket")
    memberships = signatures.where("doc_id = node").selectExpr(
        "doc_id", "explode(buckets) AS bucket"
    )
    bucket_stats = memberships.groupBy(bucket).agg(
        F.min("doc_id").alias("first"), count("*").alias("size")
    )
    bucket_groups = materialize_to_parquet(
        salted_join(
            memberships,
            materialize_to_parquet(compact_partitions(bucket_stats.where(size > 1))),
            ["bucket"],
        )
        .groupBy("doc_id", "first")
        .agg(
            collect_set(bucket).alias("buckets"),
            collect_set(when(size > crowd_rows, bucket)).alias("crowds"),
            F.sum(size.cast("double")).alias("pairs"),
        )
    )
    is_sparse = count("*") ** 2 > greatest(F.sum("pairs"), lit(_SMALL_POOL_PAIRS))
    sparse_groups = materialize(
        bucket_groups.groupBy("first").agg(is_sparse.alias("loose")).where("loose")
    )
    pools = when(col("loose"), col("buckets")).otherwise(array(xxhash64("first")))
    return materialize_to_parquet(
        lookup_join(bucket_groups, sparse_groups, ["first"], "left")
        .groupBy("doc_id")
        .agg(
            flatten(collect_list(pools)).alias("pools"),
            flatten(collect_list("crowds")).alias("crowds"),
            F.min("first").alias("home"),
            F.sum("pairs").alias("centrality"),
        )
    )


def _build_candidates(
    texts: DataFrame, neighbourhoods: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add each candidate's `text`, `weight`, `n_shingles` and `sketch` to the neighbourhoods."""

    def compute_sketches(values: pa.Array) -> pa.Array:
        shingle_sets = (similarity.shingles(text.as_py()) for text in values)
        return_type = pa.struct({"n_shingles": pa.int64(), "sketch": pa.binary()})
        return pa.array(
            [(len(shingles), similarity.sketch(shingles)) for shingles in shingle_sets],
            return_type,
        )

    sketch_udf = make_batch_udf(
        compute_sketches, "struct<n_shingles: bigint, sketch: binary>"
    )
    weight = greatest(octet_length("text"), lit(_DOCUMENT_BYTES))
    return materialize_to_parquet(
        lookup_join(
            texts, materialize(neighbourhoods.select("doc_id")), ["doc_id"], "left_semi"
        )
        .withColumn("sketched", sketch_udf("text"))
        .select("doc_id", "text", weight.alias("weight"), "sketched.*")
        .join(neighbourhoods, "doc_id")
        .distinct()
    )


def _assign_blocks(candidates: DataFrame, block_rows: int) -> DataFrame:
    """Add a `block` key per `home`, salting oversized groups across several blocks."""
    n_blocks = ceil(F.sum("weight") / (block_rows * _DOCUMENT_BYTES)).alias("blocks")
    large_groups = materialize(
        candidates.groupBy("home").agg(n_blocks).where("blocks > 1")
    )
    block_key = xxhash64("home", pmod(xxhash64("doc_id"), col("blocks")))
    return lookup_join(candidates, large_groups, ["home"], "left").withColumn(
        "block", block_key
    )


def _assign_components(
    candidates: DataFrame, components: Materialized, block_rows: int
) -> DataFrame:
    """Add each candidate's connected component as `circle`.

    A large component gets its own `home`, since its blocks need not be compared with each other.
    """
    component_id = coalesce("component_id", "doc_id")
    with_components = candidates.join(
        components.renamed(node="doc_id").lookup, "doc_id", "left"
    )
    component_sizes = components.rows.groupBy(
        col("component_id").alias("circle")
    ).count()
    large_components = materialize(component_sizes.where(col("count") > block_rows))
    partition_key = when(col("count").isNull(), col("home")).otherwise(
        xxhash64("circle")
    )
    with_sizes = lookup_join(
        with_components.withColumn("circle", component_id),
        large_components,
        ["circle"],
        "left",
    )
    return with_sizes.withColumn("home", partition_key)


def _build_anchor_comparisons(candidates: DataFrame) -> DataFrame:
    """Group the members of large buckets, per block, with their most central neighbour as anchor.

    Return `meeting` (the comparison group key) and `doc_id`.
    """
    memberships = candidates.select(
        "doc_id", "block", "centrality", explode("crowds").alias("crowd")
    )
    anchor_rank = struct(col("centrality").alias("pull"), col("doc_id").alias("anchor"))
    anchors = (
        memberships.groupBy("crowd")
        .agg(F.max(anchor_rank).alias("centre"))
        .select("crowd", "centre.*")
    )
    return (
        lookup_join(memberships, materialize(compact_partitions(anchors)), ["crowd"])
        .groupBy("doc_id", "block")
        .agg(F.max(struct("pull", "anchor"))["anchor"].alias("anchor"))
        .select(
            xxhash64("anchor", "block").alias("meeting"),
            explode(array("doc_id", "anchor")).alias("doc_id"),
        )
    )


def _assign_tiles(memberships: DataFrame, chunk_rows: int) -> DataFrame:
    """Assign tiles so that any two members of a `pool` in different components share a `tile`.

    A large pool is split into chunks of whole blocks, and each tile covers a pair of chunks. The
    pool's largest component gets its own chunks, which need not be compared with each other.
    """
    component_size = col("count")
    largest = F.max(struct(component_size, "circle"))
    component_sizes = memberships.groupBy("pool", "circle").count()
    pool_stats = component_sizes.groupBy("pool").agg(
        F.sum(component_size).alias("size"),
        largest["circle"].alias("main_circle"),
        ceil(largest["count"] / chunk_rows).alias("main_chunks"),
        ceil((F.sum(component_size) - largest["count"]) / chunk_rows).alias(
            "other_chunks"
        ),
    )
    large_pools = materialize(
        compact_partitions(pool_stats.where(col("size") > chunk_rows).drop("size"))
    )
    in_main_component = col("circle").eqNullSafe(col("main_circle"))
    n_main = zeroifnull("main_chunks")
    n_other = coalesce("other_chunks", lit(1))
    chunk_id = when(in_main_component, n_other + pmod("block", n_main)).otherwise(
        pmod("block", n_other)
    )
    last_paired_chunk = when(in_main_component, n_other).otherwise(n_other + n_main) - 1
    return (
        lookup_join(memberships, large_pools, ["pool"], "left")
        .where(n_other > 0)
        .withColumn("partner", explode(sequence(lit(0), last_paired_chunk)))
        .withColumn(
            "tile",
            xxhash64("pool", least(chunk_id, "partner"), greatest(chunk_id, "partner")),
        )
        .select("tile", *memberships.drop("pool").columns)
    )


def _build_sketch_comparisons(
    candidates: DataFrame, similarity: SimilarityConfig, chunk_rows: int
) -> DataFrame:
    """Group the documents whose sketches suggest a link, per pair of blocks.

    Return `meeting` (the comparison group key) and `doc_id`.
    """
    memberships = candidates.select(
        "doc_id",
        "block",
        "circle",
        "n_shingles",
        "sketch",
        explode("pools").alias("pool"),
    )
    compare = functools.partial(compare_sketches, similarity)
    schema = "doc_id bigint, block bigint, other bigint"
    comparison_key = xxhash64(least("block", "other"), greatest("block", "other"))
    sketch_matches = map_groups(
        _assign_tiles(memberships, chunk_rows), "tile", compare, schema
    )
    return sketch_matches.select(comparison_key.alias("meeting"), "doc_id")


def _verify_links(
    candidates: DataFrame, comparisons: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify links on full shingle sets and return the linked pairs of components.

    Only enough pairs are emitted to preserve connectivity within each comparison group.
    """
    comparison_docs = candidates.select("doc_id", "circle", "sketch", "text").join(
        materialize(compact_partitions(comparisons.distinct())).lookup, "doc_id"
    )
    compare = functools.partial(compare_sets, similarity)
    return map_groups(
        comparison_docs,
        "meeting",
        compare,
        "circle bigint, smaller bigint",
        uneven=True,
    )


def _group_near_duplicates(
    texts: DataFrame, similarity: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Group keyed texts into connected components of near duplicates.

    Return `doc_id`, `given_id`, `n_shingles` and `component_id` (the component's smallest key).
    """
    signatures = _with_representative_ids(_compute_signatures(texts, similarity))
    neighbourhoods = _build_candidate_neighbourhoods(
        signatures, crowd_rows=block_rows // 2
    )
    candidates = _build_candidates(texts, neighbourhoods, similarity)
    rows_per_partition = candidates.count() // get_shuffle_partitions(
        texts.sparkSession
    )
    block_rows = min(block_rows, max(rows_per_partition, _MIN_BLOCK_ROWS))

    singletons = _assign_blocks(
        candidates.withColumn("circle", col("doc_id")), block_rows
    )
    anchor_components = connected_components(
        _verify_links(singletons, _build_anchor_comparisons(singletons), similarity)
    )
    with_components = _assign_blocks(
        _assign_components(candidates, anchor_components, block_rows), block_rows
    )
    links = _verify_links(
        with_components,
        _build_sketch_comparisons(with_components, similarity, block_rows),
        similarity,
    )

    components = connected_components(links.union(anchor_components.rows))
    return lookup_join(signatures.drop("buckets"), components, ["node"], "left").select(
        "doc_id",
        "given_id",
        "n_shingles",
        coalesce("component_id", "node").alias("component_id"),
    )


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_rows: int = BLOCK_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents that are connected by links of at least the given `similarity`.

    For each row, return `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected
    component) and `kept` (whether the two ids are equal). Texts are never truncated, and every link
    is verified on full shingle sets. A text that is null or has no words has no links. A row with
    a null id has no links and a null component. Duplicate rows each get the same result, and
    different texts with the same id are treated as separate documents.
    """
    texts = select_texts(docs, id_col, text_col)
    keys = RowKeys.of(texts, "doc_id")
    return keys.named(
        _group_near_duplicates(keys.keyed(texts, "text"), similarity, block_rows)
    ).selectExpr(
        "given_id AS doc_id",
        "n_shingles",
        "component_id",
        "component_id <=> given_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each `near_duplicates` group, with all its columns.

    Ties on id are broken by a hash of the text. Rows with a null id are always kept.
    """
    full_rows = docs.select(
        col(id_col).cast("bigint").alias("doc_id"),
        to_utf8_bytes(text_col).alias("text"),
        struct("*").alias("row"),
    )
    keys = RowKeys.of(full_rows, "doc_id")
    keyed = keys.keyed(full_rows, "text")
    groups = keys.named(
        _group_near_duplicates(keyed.drop("row"), similarity, BLOCK_ROWS)
    )
    key_counts = groups.groupBy(
        "doc_id", expr("doc_id = first_key").alias("kept")
    ).count()
    duplicate_keys = materialize(
        compact_partitions(key_counts.where("NOT kept OR count > 1").drop("count")),
        repeated=bool_or("kept"),
    )
    flagged = lookup_join(
        keyed.select("doc_id", "row"), duplicate_keys, ["doc_id"], "left"
    )
    deduplicated = flagged.where(col("kept").isNull())
    if duplicate_keys.metrics["repeated"]:
        deduplicated = deduplicated.union(
            flagged.where("kept").dropDuplicates(["doc_id"])
        )
    return deduplicated.select("row.*")
