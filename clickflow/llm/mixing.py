"""Mixing sources to target weights along a low-discrepancy schedule.

The points of the van der Corput sequence go through the cumulative weights of the
sources: each gives a slot to the source in whose share it falls, until every source
has the slots of its target. Each source's documents are shuffled and laid end to
end, again and again up to the target, and cut into blocks of equal length, which
take the source's slots by rank. So every stretch of the mix, however short, holds
the sources in nearly their weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickflow.llm.running_sums import hash_bucket, with_running_sum
from clickflow.llm.storage import stored, table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 1024
#: Points that are laid out from one row, and (as a power of two) turns that are ranked together at most.
_RUN = 4096
_BIN_BITS = 17


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that the mix takes of each source: source, source_no, source_size, target.

    Sources, in order of their names with null last, weigh `weights` in turn. The
    targets share out all words by weight; none exceeds `max_repeats` times its
    source, and what it leaves goes to the others by weight. There is one row for
    each source, so the windows sort a small table.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(by_name) - 1
    sources = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size"))).select(
        "source", "source_size", number.alias("source_no"),
        F.element_at(F.array(*map(F.lit, weights)), F.pmod(number, F.lit(len(weights))) + 1).alias("weight"),
    ).withColumn("most", F.col("source_size") * max_repeats)
    # In order of most/weight, some first sources are held to their most, and the
    # others share the rest at one rate: the first rate that the next source can bear.
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    held = F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    everything = F.sum("source_size").over(by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    rate = (
        sources.select(((everything - held) / open_weight).alias("rate"), (F.col("most") / F.col("weight")).alias("room"))
        .where("rate <= room").agg(F.min("room").alias("room"), F.min_by("rate", "room").alias("rate"))
    ).first()["rate"] or 0.0
    return sources.select(
        "source", "source_no", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * F.lit(rate)).alias("target"))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix's slots: slot, source_no, block (the slot's rank in its source), words.

    With 2^m points, at least as many as there are blocks, the van der Corput
    sequence reaches each multiple of 2^-m once. A source's share of the unit
    interval therefore holds no fewer points than the source has blocks; later
    points of a source that has run out are left out. The last slot of a source
    takes only what its target still lacks.
    """
    sources = targets.select("source_no", F.round("target").cast("long").alias("all_words")).where("all_words > 0")
    sources = sources.withColumn("blocks", F.ceil(F.col("all_words") / block_words))
    total = sources.agg(F.sum("blocks")).first()[0] or 1
    bits = max(1, (total - 1).bit_length())
    upto = F.sum("blocks").over(Window.orderBy("source_no"))  # one row for each source

    def first_point(blocks: Column) -> Column:
        """The least multiple of 2^-m that is not below the share of the blocks before."""
        scaled = blocks.cast("decimal(19,0)") * F.lit(1 << bits).cast("decimal(19,0)")
        return F.call_function("div", scaled + F.lit(total - 1), F.lit(total))

    shares = sources.withColumn("upto", upto).withColumns({"low": first_point(F.col("upto") - F.col("blocks")), "high": first_point(F.col("upto")) - 1})
    runs = shares.withColumn("first", F.explode(F.sequence("low", "high", F.lit(_RUN).cast("long"))))
    points = runs.repartition("source_no", "first").withColumn("point", F.explode(F.sequence("first", F.least(F.col("first") + _RUN - 1, "high"))))
    # A point's turn in the sequence has its digits in reverse.
    turn = F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("long")
    drawn = points.select("source_no", "blocks", "all_words", turn.alias("turn"), F.lit(1).cast("long").alias("one"))
    drawn = drawn.withColumn("bin", F.shiftright("turn", min(_BIN_BITS, max(0, bits - 10))))
    ranked = with_running_sum(drawn, ["source_no"], "bin", ["turn"], "one", "block").where("block < blocks")
    ranked = ranked.withColumn("words", F.least(F.lit(block_words), F.col("all_words") - F.col("block") * block_words))
    return with_running_sum(ranked, [], "bin", ["turn"], "one", "slot").select("slot", "source_no", "block", "words")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS, seed: int = 1) -> DataFrame:
    """What each slot of the mix takes of each document.

    Columns: row (a number for each input row), doc_id, source, size, source_size,
    target, slot, first_word, words. A document of which nothing is taken has one
    row with a null slot. A null text has no words; null is a source of its own.
    Repeated rows take part each; other columns are ignored. `seed` picks the shuffle.
    """
    sized = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(F.col("text")).alias("size")))
    targets = stored(source_targets(sized, weights, max_repeats))
    shuffled = sized.join(targets, sized.source.eqNullSafe(targets.source)).drop(targets.source)
    shuffled = shuffled.withColumn("order", F.xxhash64("doc_id", F.lit(seed))).withColumn("bucket", hash_bucket(F.col("order"), sized.count()))
    placed = with_running_sum(shuffled, ["source_no"], "bucket", ["order", "row"], "size", "place")
    # The source's words repeat end to end; a document is met again in every turn up to the target.
    turns = F.expr("sequence(0L, greatest(0L, cast(ceil((target - place) / greatest(source_size, 1L)) as bigint) - 1L))")
    met = placed.withColumn("turn", F.explode(turns)).withColumn("begin", F.col("place") + F.col("turn") * F.col("source_size"))
    last = F.floor((F.col("begin") + F.greatest("size", F.lit(1)) - 1) / block_words)
    parts = met.withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / block_words), last)))
    slots = schedule(targets, block_words)
    joined = parts.join(slots, ["source_no", "block"], "left")
    start = F.greatest(F.col("begin"), F.col("block") * block_words)
    end = F.least(F.col("begin") + F.col("size"), F.col("block") * block_words + F.col("words"))
    words = F.when(F.col("slot").isNull(), 0).otherwise(F.greatest(end - start, F.lit(0))).cast("long")
    return joined.select(
        "row", "doc_id", "source", "size", "source_size", "target", F.when(words > 0, F.col("slot")).alias("slot"),
        (start - F.col("begin")).alias("first_word"), words.alias("words"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of docs as often as the mix takes them, rounded to whole documents.

    `options` are those of mix_sources. Documents without words are not taken.
    """
    taken = mix_sources(docs, **options).groupBy("row", F.col("doc_id").alias("__id")).agg(F.sum("words").alias("words"), F.first("size").alias("size"))
    copies = taken.groupBy("__id").agg(F.round(F.sum("words") / F.greatest(F.sum("size"), F.lit(1))).cast("int").alias("__copies")).where("__copies > 0")
    rows = docs.select(F.struct("*").alias("__row"))
    chosen = rows.join(copies, F.col("__row.doc_id").eqNullSafe(F.col("__id")))
    return chosen.select("__row", F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("__copy")).select("__row.*")


def mixed_document_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix of all sources takes of every document, repeats counted."""
    mixed = mix_sources(table(spark, tables_dir, "documents"))
    return mixed.groupBy("row", "doc_id", "size", "source_size", "target").agg(F.sum("words").alias("taken")).drop("row")
