"""Mix sources to target weights along a low-discrepancy schedule, with built-in functions only.

Each source's documents are shuffled, concatenated and split into blocks of equal size. The mix is
a sequence of slots, one per block. Slot `t` gets the `t`-th van der Corput point, and the cumulative
block counts of the sources map that point to a source. The source's `n`-th slot then holds its
`n`-th block. This keeps both the whole mix and every contiguous range close to the target weights.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pantrylens.llm.tables import broadcast_if_small, settle, unique_column_name
from pantrylens.llm.words import WORD_PATTERN

# The block size gives the average source this many blocks, but is capped at MAX_BLOCK_SIZE.
BLOCKS_PER_SOURCE = 256
MAX_BLOCK_SIZE = 1024
# Running totals are computed in chunks of about this many rows, so no task sorts a whole source.
CHUNK_ROWS = 1 << 14
MIN_CHUNKS = 1024


class MixPlan(NamedTuple):
    """`documents` has one row per input row: `row`, `doc_id`, `version`, `source`, `size`, and its
    source's `source_size` and `target`. Each row of `pieces` maps `length` words of a `row`,
    beginning at word `start`, to `offset` in `slot` for one `epoch` of its source."""

    documents: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return the documents with the number of words sampled from each, across all epochs."""
        totals = self.pieces.groupBy("row").agg(F.sum("length").alias("taken"))
        return self.documents.join(totals, "row", "left").fillna({"taken": 0})


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the distinct sources, sorted by code point, nulls last."""
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(weight) for weight in weights])[rank % len(weights)]
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `docs` (`doc_id`, `text`, `source`) by `weights` (`source`, `weight`).

    Sizes are in words. A budget of `fraction` times the corpus size is allocated by weight. Each
    target is capped at `max_epochs` times its source's size, and the excess is redistributed among
    the other sources. The mix meets each target to the nearest word and is independent of row
    order. A long text spans several blocks.

    A null text has size 0 and is never sampled. Null is a valid source, and a source without a
    positive weight is not sampled. Every row is a document, including duplicates and rows with a
    null id. Other columns are ignored, and empty input produces an empty mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    doc_sizes = docs.select(
        "doc_id", _version_hash().alias("version"), "source", size.alias("size")
    )
    doc_sizes = settle(
        doc_sizes.withColumn("row", F.monotonically_increasing_id()), "sizes"
    )
    targets = settle(
        _compute_source_targets(doc_sizes, weights, fraction, max_epochs), "targets"
    )
    mean_target = targets.agg(F.avg("target")).first()[0] or 0
    block_size = min(max(int(mean_target / BLOCKS_PER_SOURCE), 1), MAX_BLOCK_SIZE)

    targets = targets.withColumnRenamed("source", "name")
    target_lookup = broadcast_if_small(
        targets, 64 + F.coalesce(F.octet_length("name"), F.lit(0))
    )
    documents = doc_sizes.join(target_lookup, F.expr("source <=> name"))
    pieces = _split_into_blocks(documents, block_size, seed).join(
        _schedule_blocks(targets, block_size), ["number", "block"]
    )
    return MixPlan(
        documents.select(
            "row", "doc_id", "version", "source", "size", "source_size", "target"
        ),
        pieces.select("row", "epoch", "start", "length", "slot", "offset"),
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the sampled rows of `docs` in mix order, once per epoch in which they are sampled.

    All columns pass through. The last document of a source is truncated to its sampled words.
    """
    temp_col = unique_column_name(docs, "_take")
    samples = (
        plan.pieces.groupBy("row", "epoch")
        .agg(
            F.sum("length").alias("words"),
            F.min(F.struct("slot", "offset")).alias("place"),
        )
        .join(plan.documents, "row")
        .select(F.struct("doc_id", "version", "words", "size", "place").alias(temp_col))
    )
    sample = F.col(temp_col)
    join_condition = F.col("doc_id").eqNullSafe(sample["doc_id"]) & (
        _version_hash() == sample["version"]
    )
    deduplicated = (
        docs.withColumn(temp_col, _version_hash())
        .dropDuplicates(["doc_id", temp_col])
        .drop(temp_col)
    )
    spaced_words = F.regexp_extract_all(
        "text", F.lit(rf"[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
    )
    truncated_text = F.concat_ws(
        "", F.slice(spaced_words, 1, sample["words"].cast("int"))
    )
    text = F.when(sample["words"] < sample["size"], truncated_text).otherwise(
        F.col("text")
    )
    mixed = deduplicated.join(settle(samples, "takes"), join_condition).withColumn(
        "text", text
    )
    return mixed.orderBy(sample["place"]).drop(temp_col)


def _version_hash() -> Column:
    return F.xxhash64("text", F.col("source").isNull(), "source")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Return one numbered target row per source. Unpartitioned windows only run on this summary.

    Uses water-filling: sources reach their caps in order of cap per unit weight. Capping the first
    few leaves the rest a `level` of words per unit weight, and the solution is the maximum level.
    """
    weights = weights.groupBy(F.col("source").alias("name")).agg(
        F.sum("weight").alias("weight")
    )
    sources = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
        .join(weights, F.expr("source <=> name"), "left")
    )
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double"))
    cap = F.when(weight.isNotNull(), F.col("source_size") * max_epochs).otherwise(0)
    cap_window = Window.orderBy(cap / weight, "source")
    preceding_window = cap_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_window = cap_window.rowsBetween(0, Window.unboundedFollowing)
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = F.sum("source_size").over(full_window) * fraction
    remaining_budget = budget - F.coalesce(F.sum(cap).over(preceding_window), F.lit(0))
    levels = sources.withColumn(
        "level", remaining_budget / F.sum(weight).over(remaining_window)
    )
    target = F.least(cap.cast("double"), weight * F.max("level").over(full_window))
    source_number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    return levels.select(
        source_number.alias("number"),
        "source",
        "source_size",
        "rows",
        target.alias("target"),
    ).withColumn("quota", F.round("target").cast("bigint"))


def _split_into_blocks(documents: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Split each source's documents across numbered blocks, reshuffling for every epoch."""
    num_epochs = F.ceil(F.col("quota") / F.col("source_size"))
    doc_epochs = documents.filter("size > 0 AND quota > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), num_epochs.cast("int") - 1))
    )
    shuffle_key = F.xxhash64("doc_id", "version", "epoch", F.lit(seed))
    num_chunks = F.greatest(F.ceil(F.col("rows") / CHUNK_ROWS), F.lit(MIN_CHUNKS))
    shuffled = doc_epochs.withColumns(
        {"draw": shuffle_key, "chunk": F.pmod(shuffle_key, num_chunks)}
    )
    with_offsets = _with_running_offset(
        shuffled, ["number", "epoch"], ["draw", "row"], F.col("size")
    )

    doc_start = F.col("epoch") * F.col("source_size") + F.col("before")
    doc_end = F.least(doc_start + F.col("size"), "quota")
    spanned_blocks = F.sequence(
        F.expr(f"begin DIV {block_size}"), F.expr(f"(finish - 1) DIV {block_size}")
    )
    piece_start = F.greatest("begin", F.col("block") * block_size)
    return (
        with_offsets.withColumns({"begin": doc_start, "finish": doc_end})
        .filter("begin < finish")
        .withColumn("block", F.explode(spanned_blocks))
        .select(
            "number",
            "block",
            "row",
            "epoch",
            (piece_start - F.col("begin")).alias("start"),
            (F.least("finish", (F.col("block") + 1) * block_size) - piece_start).alias(
                "length"
            ),
            (piece_start % block_size).alias("offset"),
        )
    )


def _schedule_blocks(targets: DataFrame, block_size: int) -> DataFrame:
    """Assign each `slot` a source `number` and a `block`, its rank among that source's slots.

    The first 2**n van der Corput points are the multiples of 2**-n, each once. Scaled by 2**n and
    filtered to those below the total block count, they give each source exactly one slot per block.
    Slot numbers have gaps where a point was filtered out.
    """
    num_blocks = F.expr(f"(quota + {block_size - 1}) DIV {block_size}")
    total_blocks, num_sources = targets.agg(F.sum(num_blocks), F.count("*")).first()
    bits = max((total_blocks or 0) - 1, 1).bit_length()
    # Bin into cells so the range join runs as an equi-join. A source overlaps two cells on average.
    cell_size = max(2**bits // max(num_sources, MIN_CHUNKS), 1)
    cells = F.sequence(
        F.expr(f"low DIV {cell_size}"), F.expr(f"(high - 1) DIV {cell_size}")
    )
    intervals = (
        targets.withColumn("high", F.sum(num_blocks).over(Window.orderBy("number")))
        .withColumn("low", F.col("high") - num_blocks)
        .filter("low < high")
        .select("number", "low", "high", F.explode(cells).alias("cell"))
    )
    digits = F.lpad(F.bin("slot"), bits, "0")
    points = targets.sparkSession.range(2**bits).toDF("slot")
    points = points.withColumn("point", F.conv(F.reverse(digits), 2, 10).cast("bigint"))
    in_interval = F.expr(
        f"point DIV {cell_size} = cell AND point >= low AND point < high"
    )
    slots_per_chunk = min(math.ceil(2**bits / MIN_CHUNKS), CHUNK_ROWS)
    slots = points.join(intervals, in_interval).withColumn(
        "chunk", F.expr(f"slot DIV {slots_per_chunk}")
    )
    ranked = _with_running_offset(slots, ["number"], ["slot"], F.lit(1))
    return ranked.select("slot", "number", F.col("before").alias("block"))


def _with_running_offset(
    df: DataFrame, group_cols: list[str], order: list[str], amount: Column
) -> DataFrame:
    """Add `before`, the sum of `amount` over a group's preceding rows by `chunk`, then `order`."""

    def sum_preceding(
        partition_cols: list[str], order_cols: list[str], value: Column
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    chunk_cols = [*group_cols, "chunk"]
    chunk_totals = df.groupBy(*chunk_cols).agg(F.sum(amount).alias("total"))
    chunk_offsets = chunk_totals.select(
        *chunk_cols, sum_preceding(group_cols, ["chunk"], F.col("total")).alias("base")
    )
    offset = F.col("base") + sum_preceding(chunk_cols, order, amount)
    return df.join(chunk_offsets.hint("merge"), chunk_cols).withColumn("before", offset)
