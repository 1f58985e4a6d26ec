"""Mix corpus sources according to target weights, using only Spark expressions.

1. Concatenate each source's documents and split their words into fixed-size blocks.
2. For each output shard, sample the number of blocks per source from a multinomial distribution. Rescale each
   source's counts to its quota so that sampling variance cannot push it over its cap.
3. Number each source's slots consecutively across shards, and map them to its blocks with a separate pseudorandom
   permutation for each epoch.
4. Join slots to blocks on the block index.

Only IDs and sizes are shuffled until the last step, and no step collects a source's documents in a single task. All
randomness comes from seeded hashes, so the mix is deterministic regardless of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_sort,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    forall,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from waytally.llm.columns import row_key, bind_once
from waytally.llm.tables import with_row_key, deduplicate_by_key
from waytally.operators.joins import lookup_join
from waytally.session import cut_lineage, compact_if_small, shuffle_tasks

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_AND_SPACE_PATTERN = rf"{WORD_PATTERN}[\x20\x09-\x0D]*"

DOCS_PER_RANGE = 1_000_000
PERMUTATION_ROUNDS = 32

# A hash table of this many planned pieces takes about 100 MB.
MAX_TASK_PIECES = 1_000_000

_KEY_COLUMNS = ("doc_id", "source")


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a weighted mix of sources.

    `documents` has one row per distinct document: `row_key`, `doc_id`, `source_key` and `size`. `sources` has one row
    per source: `source_key`, `source`, `source_size`, `weight` and `target`. `pieces` has one row per document
    (`row_key`) in each sampled block: the piece's start (`first_word`), length (`words`) and `block_offset`, plus the
    block's `shard`, sort key within that shard (`place`), `source_key`, `slot` and `epoch`. `most_pieces` is an upper
    bound on the number of pieces, and `has_repeats` indicates whether the input contained duplicate documents.
    """

    documents: DataFrame
    sources: DataFrame
    source_count: int
    pieces: DataFrame
    most_pieces: float
    has_repeats: bool

    def usage(self) -> DataFrame:
        """Return each document's `doc_id`, `size`, `source_size`, `target`, `taken` and `source`.

        `taken` is the number of words sampled, summed over all epochs.
        """
        sampled_counts = self.pieces.groupBy("row_key").agg(
            F.sum("words").alias("taken")
        )
        doc_usage = self.documents.join(sampled_counts, "row_key", "left").fillna(
            {"taken": 0}
        )
        doc_usage = lookup_join(
            doc_usage, self.sources, ["source_key"], self.source_count, "row_key"
        )
        return doc_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Build the sampled blocks from the planned `docs`: `shard`, `place`, `source`, `doc_ids` and `words`."""
        pieces_by_doc = self.pieces.groupBy("row_key").agg(
            collect_list(struct("*")).alias("pieces")
        )

        def extract_pieces(words: Column) -> Column:
            return transform(
                "pieces",
                lambda piece: piece.withField("words", _slice_words(words, piece)),
            )

        pieces = bind_once(
            regexp_extract_all("row.text", lit(WORD_PATTERN), 0), extract_pieces
        )
        sampled_docs = self._with_rows(
            pieces_by_doc, docs.select(*_KEY_COLUMNS, "text")
        )
        exploded_pieces = sampled_docs.select(
            "row.doc_id", "row.source", inline(pieces)
        )
        sorted_pieces = array_sort(
            collect_list(struct("block_offset", "doc_id", "words"))
        )
        blocks = exploded_pieces.groupBy("shard", "place", "source", "slot").agg(
            sorted_pieces.alias("parts")
        )
        content_cols = col("parts.doc_id").alias("doc_ids"), flatten(
            "parts.words"
        ).alias("words")
        return blocks.select("shard", "place", "source", *content_cols)

    def excerpts(self, docs: DataFrame) -> DataFrame:
        """Return the mix as rows of the planned `docs`, one per contiguous span per epoch, partitioned by shard.

        Fully sampled documents are unchanged; otherwise `text` is sliced at word boundaries.
        """
        epoch_window = Window.partitionBy("row_key", "epoch").orderBy("first_word")
        spans_by_doc = (
            self.pieces.repartition("row_key")
            .withColumn(
                "skipped",
                col("first_word") - _exclusive_running_sum("words", epoch_window),
            )
            .groupBy("row_key", "epoch", "skipped")
            .agg(
                F.min(struct("first_word", "shard", "place")).alias("first"),
                F.sum("words").alias("words"),
            )
            .groupBy("row_key")
            .agg(
                collect_list(col("first").withField("words", col("words"))).alias(
                    "stretches"
                )
            )
            .join(self.documents.select("row_key", "size"), "row_key")
        )

        def is_full_doc(span: Column) -> Column:
            return span["words"] == col("size")

        def extract_spans(words: Column) -> Column:
            def with_text(span: Column) -> Column:
                return span.withField(
                    "text",
                    when(~is_full_doc(span), array_join(_slice_words(words, span), "")),
                )

            return transform("stretches", with_text)

        words = when(
            ~forall("stretches", is_full_doc),
            regexp_extract_all("row.text", lit(_WORD_AND_SPACE_PATTERN), 0),
        )
        return (
            self._with_rows(spans_by_doc, docs)
            .select("row", "row_key", inline(bind_once(words, extract_spans)))
            .withColumn(
                "row", col("row").withField("text", coalesce("text", "row.text"))
            )
            .repartition("shard")
            .sortWithinPartitions("shard", "place", "row_key")
            .select("row.*")
        )

    def _with_rows(self, plans: DataFrame, docs: DataFrame) -> DataFrame:
        """Join each document's plan to its full `row`.

        If the plans fit in task memory, use a shuffle hash join to avoid sorting the texts.
        """
        keyed_docs = with_row_key(docs, *_KEY_COLUMNS)
        if self.most_pieces <= MAX_TASK_PIECES * shuffle_tasks(docs.sparkSession):
            plans = plans.hint("shuffle_hash")
        return (
            deduplicate_by_key(keyed_docs) if self.has_repeats else keyed_docs
        ).join(plans, "row_key")


def plan_mix(
    docs: DataFrame,
    weight_fn: Callable[[Column], Column],
    volume: float = 1.0,
    max_passes: float = 2.0,
    block_words: int = 1024,
    shard_blocks: int = 512,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with `volume` times the word count of `docs`, weighting each `source` by `weight_fn`.

    `text` is split into words on ASCII whitespace. Each source's target is capped at `max_passes` times its size, and
    the excess is redistributed to the other sources by weight. Each source contributes exactly its target, rounded
    down to a whole word, and is sampled without replacement within each epoch.

    Null text has no words, a null source is treated as a regular source, and null or negative weights count as 0. Rows
    are deduplicated on `doc_id`, `source` and `text`. Long documents span multiple blocks. Empty input produces no
    rows, and extra columns are ignored.
    """
    if min(volume, max_passes) < 0 or min(block_words, shard_blocks) < 1:
        raise ValueError(
            "volume and max_passes must not be negative, and blocks and shards not empty"
        )
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = docs.select(
        row_key(*_KEY_COLUMNS).alias("row_key"), *_KEY_COLUMNS, word_count.alias("size")
    ).distinct()
    row_count = docs.count()
    doc_sizes = cut_lineage(compact_if_small(doc_sizes, row_count)).withColumn(
        "source_key", xxhash64("source")
    )
    sources = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("docs")
    )
    sources = sources.withColumn(
        "weight", greatest(weight_fn(col("source")).cast("double"), lit(0.0))
    )
    sources = cut_lineage(
        _with_targets(sources, volume, max_passes).withColumn(
            "quota", _block_quota(block_words)
        )
    )
    totals = sources.agg(
        F.count("*"), F.sum("quota"), F.max("docs"), F.sum("docs")
    ).first()
    source_count, slot_count, max_source_docs, doc_count = (
        total or 0 for total in totals
    )

    slot_ranges = allocate_slots_to_shards(
        sources.select("source_key", "quota"),
        source_count,
        slot_count,
        shard_blocks,
        seed,
    )
    slot_ranges = lookup_join(
        slot_ranges,
        sources.select("source_key", "source_size", "target"),
        ["source_key"],
        source_count,
        "shard",
    )
    slots = _expand_slots(slot_ranges, block_words, seed)
    doc_pieces = _split_into_blocks(doc_sizes, max_source_docs, block_words, seed)
    pieces = (
        slots.join(doc_pieces, ["source_key", "block"])
        .withColumn("words", least("words", col("wanted") - col("block_offset")))
        .filter(col("words") > 0)
        .select(
            "shard",
            "place",
            "source_key",
            "slot",
            "epoch",
            "row_key",
            "block_offset",
            "first_word",
            "words",
        )
    )
    max_pieces = slot_count + (max_passes + 1) * doc_count
    return MixPlan(
        doc_sizes.drop("source"),
        sources.drop("docs", "quota"),
        source_count,
        pieces,
        max_pieces,
        row_count > doc_count,
    )


def cyclic_weights(weights: Sequence[float]) -> Callable[[Column], Column]:
    """Return a function that assigns `weights` round-robin to sources sorted by code point, nulls last."""

    def assign_weight(source: Column) -> Column:
        source_index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return get(lit(list(weights)), source_index % len(weights))

    return assign_weight


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a keyed permutation of [0, `size`), using the swap-or-not shuffle (Hoang et al., 2012)."""

    def apply_round(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), size) - position, size)
        return when(
            xxhash64(key, round_number, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(PERMUTATION_ROUNDS)), index.cast("long"), apply_round
    )


def allocate_slots_to_shards(
    quotas: DataFrame, source_count: int, slot_count: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Randomly split each source's `quota` of slots into a [`first_slot`, `end_slot`) range per `shard`.

    Each source is assigned an interval as wide as its quota, and each of a shard's draws picks a point uniformly from
    all intervals. Points are bucketed into about as many bins as there are sources, so the range lookup can run as an
    equi-join.
    """
    bin_size = max(1, math.ceil(slot_count / max(source_count, 1)))
    intervals = quotas.filter(col("quota") > 0).withColumn(
        "low", _exclusive_running_sum("quota", Window.orderBy("source_key"))
    )
    intervals = intervals.withColumn("high", col("low") + col("quota") - 1)
    bins = intervals.withColumn(
        "cell", explode(sequence(_int_div("low", bin_size), _int_div("high", bin_size)))
    )

    point = pmod(xxhash64(lit(seed), "id"), lit(slot_count))
    draws = quotas.sparkSession.range(slot_count).withColumns(
        {"lot": point, "cell": _int_div(point, bin_size)}
    )
    draws = lookup_join(draws, bins, ["cell"], 2 * source_count, "id").filter(
        "lot between low and high"
    )
    # Add one extra draw per source so that even the smallest source is assigned to a shard.
    extra_draws = intervals.withColumn(
        "id", pmod(xxhash64(lit(seed), "source_key"), lit(slot_count))
    )
    draws = draws.select("id", "source_key", "quota").union(
        extra_draws.select("id", "source_key", "quota")
    )
    draw_counts = draws.groupBy(
        "source_key", "quota", _int_div("id", shard_blocks).alias("shard")
    ).count()

    def scale_to_quota(count: Column) -> Column:
        return F.round(
            count / F.sum("count").over(Window.partitionBy("source_key")) * col("quota")
        ).cast("long")

    offset = _exclusive_running_sum(
        "count", Window.partitionBy("source_key").orderBy("shard")
    )
    bounds = scale_to_quota(offset).alias("first_slot"), scale_to_quota(
        offset + col("count")
    ).alias("end_slot")
    return draw_counts.select("source_key", "shard", *bounds).filter(
        "first_slot < end_slot"
    )


def _with_targets(sources: DataFrame, volume: float, max_passes: float) -> DataFrame:
    """Add each source's `target` word count using water-filling.

    Sources reach their caps in order of cap-to-weight ratio. Each source gives a candidate level, computed by assuming
    all preceding sources are capped. The actual level is the maximum of these candidates.
    """
    cap = when(col("weight") > 0, max_passes * col("source_size")).otherwise(0.0)
    cap_window = Window.orderBy(try_divide(cap, "weight"), "source_key")
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = volume * F.sum("source_size").over(
        full_window
    ) - _exclusive_running_sum(cap, cap_window)
    remaining_weight = F.sum("weight").over(
        cap_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    levels = sources.withColumn("level", try_divide(remaining_words, remaining_weight))
    return levels.withColumn(
        "target", least(cap, F.max("level").over(full_window) * col("weight"))
    ).drop("level")


def _block_quota(block_words: int) -> Column:
    """Return the block count for a source's target: all its blocks per full epoch, plus enough for the remainder."""
    size = greatest("source_size", lit(1))
    target_words = floor("target")
    return _int_div(target_words, size) * ceil(size / block_words) + ceil(
        target_words % size / block_words
    )


def _expand_slots(slot_ranges: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Explode ranges into one row per slot, with its `epoch`, `block` and the source's remaining target (`wanted`).

    A source's partial block comes last in every epoch, so the word count before a slot can be derived from its index.
    """
    slots = slot_ranges.repartition(
        shuffle_tasks(slot_ranges.sparkSession), "source_key", "shard"
    )
    slots = slots.withColumn(
        "slot", explode(sequence("first_slot", col("end_slot") - 1))
    )
    full_blocks = _int_div("source_size", block_words)
    total_blocks = ceil(col("source_size") / block_words)
    slots = slots.withColumns(
        {"epoch": _int_div("slot", total_blocks), "index": col("slot") % total_blocks}
    )
    index = col("index")
    key = xxhash64(lit(seed), "source_key", "epoch")
    return slots.withColumns(
        {
            "block": when(
                index < full_blocks,
                permute_index(index, greatest(full_blocks, lit(1)), key),
            ).otherwise(index),
            "wanted": floor("target")
            - col("epoch") * col("source_size")
            - index * block_words,
            "place": xxhash64(lit(seed), "slot", "source_key"),
        }
    )


def _split_into_blocks(
    doc_sizes: DataFrame, max_source_docs: int, block_words: int, seed: int
) -> DataFrame:
    """Split documents at their source's block boundaries, returning one row per document and `block`.

    Documents are ordered by hash. The running sum of sizes is computed within hash ranges and then across ranges,
    which distributes a large source over all tasks. The number of ranges does not affect the result.
    """
    range_bits = max(
        max_source_docs // DOCS_PER_RANGE, 2 * shuffle_tasks(doc_sizes.sparkSession)
    ).bit_length()
    sort_key = xxhash64(lit(seed), "row_key")
    docs = doc_sizes.filter(col("size") > 0).select(
        "row_key", "source_key", "size", sort_key.alias("ticket")
    )
    docs = docs.withColumn("range", shiftright("ticket", 64 - range_bits))
    ranges = docs.groupBy("source_key", "range").agg(F.sum("size").alias("size"))
    ranges = ranges.withColumn(
        "base",
        _exclusive_running_sum(
            "size", Window.partitionBy("source_key").orderBy("range")
        ),
    )
    offset_in_range = _exclusive_running_sum(
        "size", Window.partitionBy("source_key", "range").orderBy("ticket", "row_key")
    )

    start = col("start")
    end = col("start") + col("size")
    block_start = col("block") * block_words
    piece_start = greatest(start, block_start)
    return (
        docs.join(ranges.drop("size"), ["source_key", "range"])
        .withColumn("start", col("base") + offset_in_range)
        .withColumn(
            "block",
            explode(
                sequence(_int_div(start, block_words), _int_div(end - 1, block_words))
            ),
        )
        .withColumns(
            {
                "block_offset": piece_start - block_start,
                "first_word": piece_start - start,
            }
        )
        .withColumn("words", least(end, block_start + block_words) - piece_start)
        .select("source_key", "block", "row_key", "block_offset", "first_word", "words")
    )


def _slice_words(words: Column, piece: Column) -> Column:
    return F.slice(
        words, (piece["first_word"] + 1).cast("int"), piece["words"].cast("int")
    )


def _exclusive_running_sum(value: Column | str, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _int_div(value: Column | str, divisor: Column | int) -> Column:
    """Integer division."""
    return call_function("div", value, lit(divisor))
