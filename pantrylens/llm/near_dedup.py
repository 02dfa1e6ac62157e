"""Group near-duplicate documents with banded b-bit MinHash.

1. Sketch every text once, and deduplicate texts with identical shingles to one representative.
2. Bucket representatives by band key, and split each bucket into tiles of bounded size.
3. Within a tile, estimate similarities from bit counts of the packed signatures. Fetch only texts
   in a candidate pair, once per tile, and verify the pairs against their full shingle sets.
4. Compute connected components from the verified edges. A split bucket that still has several
   components is tiled again, pairing each member outside its largest component with every other
   member. Texts with too many unique shingles to reach the threshold skip this second pass.

No candidate is dropped by a size cap, and the work is linear in the size of a large group of near
duplicates, or of short pages that share a footer.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.llm.batches import (
    Columns,
    list_array,
    map_batches,
    find_run_boundaries,
    iter_text_chunks,
    rebatch_by_key,
)
from pantrylens.llm.components import connected_components
from pantrylens.llm.minhash import MinHash
from pantrylens.llm.salting import salted_join
from pantrylens.llm.tables import (
    broadcast_if_small,
    settle,
    text_hash,
    unique_column_name,
)
from pantrylens.llm.words import lengths_to_offsets

# A text uses one tile slot per this many shingles, so a tile holds fewer long texts.
SHINGLES_PER_SLOT = 4096
TEXT_KEY = ["doc_id", "version"]
MEMBER_KEY = ["member", *TEXT_KEY]

SKETCH_SCHEMA = (
    "doc_id bigint, version bigint, n_shingles bigint, digest binary, "
    "signature array<bigint>, bands array<bigint>"
)
CANDIDATE_SCHEMA = "tile bigint, seat int, doc_id bigint, version bigint, component bigint, partners array<int>"


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    minhash: MinHash = MinHash(),
    tile_size: int = 256,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    `docs` has `doc_id` and `text`, and other columns are ignored. Returns for each row `doc_id`,
    `n_shingles`, `component_id` (the smallest id in its connected component) and `kept` (whether
    the two ids are equal). `tile_size` limits how many texts a task compares at once, and has no
    effect on the result.

    A null or blank text has no shingles and no edges. Rows that share an id are one node. A row
    with a null id has no edges and no component, and is kept. Empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = docs.select(F.col("doc_id").cast("bigint"), text_hash(), "text")
    sketches = map_batches(
        texts, lambda batches: _compute_sketches(batches, minhash), SKETCH_SCHEMA
    )
    sketches = settle(sketches, "sketches")
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = settle(_deduplicate_sketches(valid_sketches), "representatives")
    members = settle(_bucket_members(representatives, tile_size), "buckets")

    def find_edges(tiles: DataFrame) -> DataFrame:
        edges = _find_verified_edges(
            tiles.join(representatives, "member"), texts, minhash, threshold
        )
        return settle(edges, "links")

    duplicate_groups = representatives.filter("count > 1").selectExpr(
        "digest", "count", "doc_id AS partner"
    )
    exact_edges = salted_join(
        valid_sketches.select("digest", "doc_id"), duplicate_groups, "digest"
    ).drop("digest")
    roots = connected_components(
        exact_edges.union(find_edges(_build_within_part_tiles(members)))
    )
    if not (split_members := members.filter("parts > 1")).isEmpty():
        split_member_keys = settle(
            representatives.join(split_members, "member", "left_semi").select(
                *MEMBER_KEY
            ),
            "crowded",
        )
        isolated_members = _find_isolated_members(
            _join_texts(split_member_keys, texts), minhash, threshold
        )
        eligible_members = settle(
            _with_component(
                split_members.join(isolated_members, "member", "left_anti"), roots
            ),
            "hopeful",
        )
        cross_edges = find_edges(
            _build_cross_component_tiles(eligible_members, tile_size)
        )
        roots = (
            roots
            if cross_edges.isEmpty()
            else connected_components(roots.union(cross_edges))
        )
    return _with_component(sketches, roots).select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, with all columns.

    If several rows share a kept id, keep the one with the smallest text hash. Rows with a null id
    are deduplicated by text.
    """
    dropped_ids = (
        near_duplicates(docs, threshold, minhash).filter("NOT kept").select("doc_id")
    )
    dropped_ids = broadcast_if_small(
        settle(dropped_ids.distinct(), "duplicates"), F.lit(16)
    )
    retained_docs = docs.join(dropped_ids, "doc_id", "left_anti").to(docs.schema)

    temp_col = unique_column_name(docs, "_shared")
    repeated_ids = (
        docs.groupBy(F.col("doc_id").alias(temp_col))
        .count()
        .filter("count > 1")
        .select(temp_col)
    )
    if (repeated_ids := settle(repeated_ids, "shared-ids")).isEmpty():
        return retained_docs
    repeated_ids = broadcast_if_small(repeated_ids, F.lit(16))
    join_condition = F.expr(f"doc_id <=> {temp_col}")
    deduplicated = (
        retained_docs.join(repeated_ids, join_condition, "left_semi")
        .groupBy("doc_id", F.when(F.col("doc_id").isNull(), text_hash()))
        .agg(F.min_by(F.struct("*"), text_hash()).alias(temp_col))
    )
    return retained_docs.join(repeated_ids, join_condition, "left_anti").union(
        deduplicated.select(f"{temp_col}.*")
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[Columns]:
    for batch in iter_text_chunks(batches, 1 << 20):
        shingle_sets = minhash.shingle_sets(batch["text"])
        minima = minhash.minima(shingle_sets)
        matrices = minhash.pack(minima).view(np.int64), minhash.band_keys(minima)
        yield [
            batch["doc_id"],
            batch["version"],
            [len(shingles) for shingles in shingle_sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            *(
                list_array(np.arange(len(m) + 1) * m.shape[1], m.ravel())
                for m in matrices
            ),
        ]


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Keep the sketch with the smallest id per shingle set, adding a `member` id and a `count`."""
    first_sketch = F.min_by(F.struct("*"), F.struct(*TEXT_KEY)).alias("first")
    representatives = sketches.groupBy("digest").agg(
        first_sketch, F.count("*").alias("count")
    )
    return representatives.select(
        "first.*", "count", F.monotonically_increasing_id().alias("member")
    )


def _bucket_members(representatives: DataFrame, tile_size: int) -> DataFrame:
    """Return the members of non-singleton buckets, with the number of `parts` per bucket."""
    num_slots = F.ceil(F.col("n_shingles") / SHINGLES_PER_SLOT).alias("places")
    buckets = F.posexplode("bands").alias("band", "bucket")
    members = representatives.select("member", "doc_id", num_slots, buckets)
    shared_buckets = (
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("count"),
            F.ceil(F.sum("places") / tile_size).alias("parts"),
        )
        .filter("count > 1")
    )
    return salted_join(members, shared_buckets, "bucket", strategy="shuffle_hash")


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("root", "doc_id")).drop("root")


def _assign_bucket_part(num_parts_col: str) -> Column:
    """Hash a member to a bucket part. Each bucket splits differently, which connects the parts."""
    return F.pmod(F.xxhash64("bucket", "member"), F.col(num_parts_col))


def _build_within_part_tiles(members: DataFrame) -> DataFrame:
    """Build one tile for each part of each bucket."""
    tile = F.xxhash64("bucket", _assign_bucket_part("parts")).alias("tile")
    return members.select(
        tile,
        F.lit(0).alias("side"),
        "band",
        "member",
        F.col("doc_id").alias("component"),
    )


def _build_cross_component_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Build tiles that pair the members of a bucket's minor components with all its other members.

    Every component except the largest is minor. A tile either pairs two parts, on sides -1 and 1,
    or holds one part of the minor components on side 0.
    """
    minor_slots = F.sum("places") - F.max("places")
    multi_component_buckets = (
        members.groupBy("bucket", "component")
        .agg(F.sum("places").alias("places"), F.count("*").alias("count"))
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("count"),
            F.max_by("component", F.struct("places", "component")).alias("main"),
            F.ceil(F.max("places") / tile_size).alias("main_parts"),
            F.ceil(minor_slots / tile_size).alias("stray_parts"),
        )
        .filter("stray_parts > 0")
    )
    is_minor = F.col("component") != F.col("main")
    num_minor_parts = F.col("stray_parts")
    member_part = F.when(is_minor, _assign_bucket_part("stray_parts")).otherwise(
        num_minor_parts + _assign_bucket_part("main_parts")
    )
    num_paired_parts = F.when(
        is_minor, num_minor_parts + F.col("main_parts")
    ).otherwise(num_minor_parts)
    part_pairs = salted_join(members, multi_component_buckets, "bucket").select(
        "*",
        member_part.alias("own"),
        F.explode(F.sequence(F.lit(0), num_paired_parts - 1)).alias("other"),
    )
    tile = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    side = F.sign(F.col("own") - F.col("other")).cast("int")
    return part_pairs.select(
        tile.alias("tile"), side.alias("side"), "band", "member", "component"
    )


def _join_texts(materialized_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each row's text. A small key set is broadcast to avoid shuffling unmatched texts."""
    join_keys = broadcast_if_small(materialized_df.select(*TEXT_KEY), F.lit(24))
    matched_texts = texts.join(join_keys, TEXT_KEY, "left_semi").dropDuplicates(
        TEXT_KEY
    )
    return materialized_df.join(matched_texts.hint("merge"), TEXT_KEY)


def _find_isolated_members(
    members: DataFrame, minhash: MinHash, threshold: float
) -> DataFrame:
    """Return members that share less than `threshold` of their shingles with the rest combined."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in iter_text_chunks(batches):
            shingle_sets = minhash.shingle_sets(batch["text"])
            sizes = [len(shingles) for shingles in shingle_sets]
            member_ids = np.repeat(batch["member"].to_numpy(), sizes)
            yield [
                np.concatenate(shingle_sets).view(np.int64),
                member_ids,
                np.repeat(sizes, sizes),
            ]

    schema = "shingle bigint, member bigint, size int"
    by_shingle = map_batches(
        members.select("member", "text"), explode_shingles, schema
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("member").alias("member"),
        F.min("size").alias("size"),
        F.count("*").alias("holders"),
    ).filter("holders = 1")
    unique_counts = unique_shingles.groupBy("member", "size").count()
    return unique_counts.filter(F.expr("(size - count) / size") < threshold).select(
        "member"
    )


def _find_verified_edges(
    tiles: DataFrame, texts: DataFrame, minhash: MinHash, threshold: float
) -> DataFrame:
    """Return enough verified edges to connect all similar texts within each tile."""
    partitioned = tiles.drop("digest", "member", "count").repartition("tile")
    candidates = map_batches(
        partitioned.sortWithinPartitions("tile", *TEXT_KEY),
        lambda batches: (
            _find_candidate_pairs(batch, minhash, threshold)
            for batch in rebatch_by_key(batches, "tile")
        ),
        CANDIDATE_SCHEMA,
    )
    candidates_with_text = _join_texts(settle(candidates, "suspects"), texts)
    return map_batches(
        candidates_with_text.repartition("tile").sortWithinPartitions("tile", "seat"),
        lambda batches: (
            _verify_candidate_pairs(batch, minhash, threshold)
            for batch in rebatch_by_key(iter_text_chunks(batches), "tile")
        ),
        "doc_id bigint, partner bigint",
    )


def _find_candidate_pairs(
    batch: pa.RecordBatch, minhash: MinHash, threshold: float
) -> Columns:
    """Return the rows that belong to a candidate pair, given a batch of complete tiles.

    `seat` is a row's index among its tile's candidates, and `partners` lists the later indices it
    is paired with. A pair that shares several bands is considered only in the first of them.
    """
    tiles, sides, bands, components, sizes = (
        batch[name].to_numpy()
        for name in ("tile", "side", "band", "component", "n_shingles")
    )
    signatures, band_keys = (
        batch[name].flatten().to_numpy().view(np.uint64).reshape(len(batch), -1)
        for name in ("signature", "bands")
    )
    bounds = find_run_boundaries(tiles)
    tile_ends = np.repeat(bounds[1:], np.diff(bounds))
    min_estimate = minhash.least_estimate(threshold)
    pairs = [np.empty((2, 0), np.int32)]
    active = np.arange(len(batch), dtype=np.int32)
    for gap in count(1):
        if not len(active := active[active + gap < tile_ends[active]]):
            break
        left, right = active, active + gap
        size_ratio = np.minimum(sizes[left], sizes[right]) / np.maximum(
            sizes[left], sizes[right]
        )
        is_eligible = (sides[left] == -sides[right]) & (
            components[left] != components[right]
        )
        left = left[is_eligible & (size_ratio >= threshold)]
        left = left[
            minhash.similarity(signatures[left], signatures[left + gap]) >= min_estimate
        ]
        left = left[
            (band_keys[left] == band_keys[left + gap]).argmax(axis=1) == bands[left]
        ]
        pairs.append(np.stack([left, left + gap]))
    left, right = np.concatenate(pairs, axis=1)

    partner_counts = np.bincount(left, minlength=len(batch))
    candidate_rows = np.flatnonzero(
        partner_counts + np.bincount(right, minlength=len(batch))
    )
    bounds = find_run_boundaries(tiles[candidate_rows])
    local_indices = np.zeros(len(batch), np.int32)
    local_indices[candidate_rows] = np.arange(len(candidate_rows)) - np.repeat(
        bounds[:-1], np.diff(bounds)
    )
    partner_indices = local_indices[right[np.argsort(left, kind="stable")]]
    return [
        tiles[candidate_rows],
        local_indices[candidate_rows],
        *(batch[name].take(candidate_rows) for name in (*TEXT_KEY, "component")),
        list_array(lengths_to_offsets(partner_counts[candidate_rows]), partner_indices),
    ]


def _verify_candidate_pairs(
    batch: pa.RecordBatch, minhash: MinHash, threshold: float
) -> Columns:
    """Verify candidate pairs by exact Jaccard similarity, skipping pairs already connected."""
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    shingle_sets = minhash.shingle_sets(batch["text"])
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    components = batch["component"].to_numpy().copy()
    partner_indices = batch["partners"].flatten().to_numpy()
    partner_offsets = lengths_to_offsets(batch["partners"].value_lengths().to_numpy())
    edges = []
    for start, end in pairwise(find_run_boundaries(batch["tile"].to_numpy()).tolist()):
        tile_components = components[start:end]
        for row in range(start, end):
            partners = (
                start + partner_indices[partner_offsets[row] : partner_offsets[row + 1]]
            )
            if not len(partners := partners[components[partners] != components[row]]):
                continue
            overlaps = _intersection_sizes(
                shingle_sets[row], [shingle_sets[partner] for partner in partners]
            )
            for partner in partners[
                overlaps * denominator
                >= (sizes[row] + sizes[partners] - overlaps) * numerator
            ]:
                if components[partner] != components[row]:
                    tile_components[tile_components == components[partner]] = (
                        components[row]
                    )
                    edges.append((row, partner))
    return list(batch["doc_id"].to_numpy()[np.array(edges, int).reshape(-1, 2).T])


def _intersection_sizes(
    sorted_set: np.ndarray, other_sets: list[np.ndarray]
) -> np.ndarray:
    """Return the size of the intersection of `sorted_set` with each of `other_sets`."""
    other_shingles = np.concatenate(other_sets)
    is_match = (
        sorted_set.take(np.searchsorted(sorted_set, other_shingles), mode="clip")
        == other_shingles
    )
    return np.add.reduceat(
        is_match, lengths_to_offsets([len(shingles) for shingles in other_sets])[:-1]
    )
