"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots of about ``BLOCK_WORDS`` words.  Slot ``i`` belongs to the source into
whose share of [0, 1) the point ``frac(i * golden ratio)`` falls, so that every stretch of the
mix, however short, has the sources in nearly the target proportions.  A source too small to
own a point gets one slot.  Every source's documents are shuffled and laid end to end, and over
again until its target is reached, ``MAX_PASSES`` times at most.  That row of words is cut into
blocks of equal length, as many as the source has slots, and the r-th slot takes the r-th block.
So each source gives its target to the word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.columns import read_documents, white_words
from quarry.llm.ordered import with_running_total
from quarry.llm.stored import stored
from quarry.operators.sizing import ROW_OVERHEAD_BYTES, fits_broadcast

GOLDEN = 0.6180339887498949
BLOCK_WORDS = 256
MAX_PASSES = 2
WEIGHTS = (5, 2, 1)      # of the sources in order of their names, repeating
MIX_SHARE = 1.5          # words of the mix per word of the corpus
SLOT_RUN = 1 << 16       # slots ranked together
SEED = 17


def targets(sources: DataFrame, total: float | None = None) -> DataFrame:
    """``sources`` (source, source_size, weight) with the words each gives to the mix, ``target``.

    Targets are proportional to the weights, but none is above ``MAX_PASSES`` times its
    source's size; what is above goes to the other sources by weight.  In order of size per
    weight, a source is full exactly if it fills up before what is left runs out.
    """
    cap = MAX_PASSES * F.col("source_size")
    everyone, earlier = Window.partitionBy(), Window.orderBy(cap / F.col("weight"), "source").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = F.lit(total) if total is not None else MIX_SHARE * F.sum("source_size").over(everyone)
    left = whole - F.coalesce(F.sum(cap).over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    rows = sources.withColumn("_level", left / weight_left).withColumn("_full", cap / F.col("weight") <= F.col("_level"))
    level = F.max(F.when(~F.col("_full"), F.col("_level"))).over(everyone)
    return rows.withColumn("target", F.when(F.col("_full"), cap).otherwise(F.col("weight") * level).cast("double")).drop("_level", "_full")


def schedule(shares: DataFrame, slots: int) -> DataFrame:
    """Rows (slot, number, rank): which source has each slot, and which of its slots it is.

    ``shares`` has a row per source: its ``number``, and ``low`` and ``high`` of its interval.
    Slots are numbered in the order of the mix, with gaps.
    """
    spark = shares.sparkSession
    held = shares.where("high > low")
    count = held.count()
    small = F.broadcast if fits_broadcast(spark, count * 3 * ROW_OVERHEAD_BYTES) else lambda table: table
    points = spark.range(slots).select(F.col("id").alias("slot"), (F.col("id") * GOLDEN % 1.0).alias("point"))
    # Intervals are matched through a grid, so that this is an equi-join.
    cell = lambda x: F.floor(x * max(100, count))
    grid = held.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))))
    stride = count + 2
    owned = points.withColumn("cell", cell(F.col("point"))).join(small(grid), "cell").where("point >= low and point < high").select(
        (F.col("slot") * stride).alias("slot"), "number", F.floor(F.col("slot") / SLOT_RUN).alias("run"))
    runs = stored(owned.groupBy("number", "run").count())
    earlier = Window.partitionBy("number").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select("number", "run", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("number", "run").orderBy("slot"))
    ranked = owned.withColumn("place", place).join(offsets, ["number", "run"]).select(
        "slot", "number", (F.col("offset") + F.col("place") - 1).alias("rank"))
    # The others' slots lie between those above, spread like the points.
    other = held.join(runs.select("number").distinct(), "number", "left_anti").withColumn("nth", F.row_number().over(Window.orderBy("number")))
    return ranked.union(other.select(
        (F.floor(F.col("nth") * GOLDEN % 1.0 * slots) * stride + F.col("nth")).alias("slot"), "number", F.lit(0).cast("long").alias("rank")))


def mix(sizes: DataFrame) -> DataFrame:
    """How much of each document the mix takes.

    ``sizes`` has doc_id, source and size (words).  The result adds the source's
    ``source_size`` and ``target``, and ``taken``: words of the document in the mix, repeats
    counted.  ``slots`` are the places in the mix of the blocks that hold the document, in order.
    Sources are weighted by ``WEIGHTS`` in order of their names, a null source last.
    Empty documents take nothing.  Rows with the same doc_id count as parts of one document
    when they share a source.  The result depends on the rows only, not on their partitions.
    """
    docs = stored(sizes.groupBy("source", "doc_id").agg(F.sum("size").alias("size")))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "number", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("number") % len(WEIGHTS) + 1).cast("int"))
    high = F.sum("target").over(Window.orderBy("number")) / F.sum("target").over(Window.partitionBy())
    before = F.coalesce(F.sum("source_size").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per source, read by several steps below.
    sources = stored(
        targets(sources.withColumn("weight", weight)).withColumn("high", high).withColumn("source_start", before)
        .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("number")), F.lit(0.0))))
    numbered = docs.join(sources.select(F.col("source").alias("_source"), "number", "source_size", "target", "source_start"),
                         F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    total = sources.agg(F.sum("target")).first()[0] or 0
    slots = stored(schedule(sources.select("number", "low", "high"), int(round(total / BLOCK_WORDS))))
    # The first ``longer`` blocks of a source have one word more than the others.
    words, count = F.round("target").cast("long"), F.least("slots", F.round("target").cast("long"))
    blocks = slots.groupBy("number").agg(F.count("*").alias("slots")).join(sources.select("number", "target"), "number").where(words > 0).select(
        "number", words.alias("words"), F.floor(words / count).alias("length"), (words % count).alias("longer"))

    shuffled = with_running_total(
        numbered.withColumn("key", F.xxhash64(F.lit(SEED), "doc_id")), ["number", "key", "doc_id"], "size", "start"
    ).withColumn("start", F.col("start") - F.col("source_start"))
    passes = shuffled.where("size > 0").join(blocks, "number").select(
        "number", "doc_id", "size", "words", "length", "longer",
        F.explode(F.array(*[F.col("start") + n * F.col("source_size") for n in range(MAX_PASSES)])).alias("start")).where(
        "start < words").withColumn("end", F.least(F.col("start") + F.col("size"), "words"))
    longer, length = F.col("longer"), F.col("length")
    block_of = lambda word: F.when(word < longer * (length + 1), F.floor(word / (length + 1))).otherwise(
        longer + F.floor((word - longer * (length + 1)) / length))
    first_word = lambda block: block * length + F.least(block, longer)
    pieces = passes.withColumn("rank", F.explode(F.sequence(block_of(F.col("start")), block_of(F.col("end") - 1))))
    begin = F.greatest("start", first_word(F.col("rank")))
    inside = F.least("end", first_word(F.col("rank") + 1)) - begin
    # Where in its slot a document begins, as a fraction, tells it from others there.
    within = (begin - first_word(F.col("rank"))) / (length + 1)
    taken = pieces.select("number", "doc_id", "rank", inside.alias("words"), within.alias("within")).join(slots, ["number", "rank"]).groupBy(
        "number", "doc_id").agg(F.sum("words").alias("taken"), F.sort_array(F.collect_list(F.col("slot") + F.col("within"))).alias("slots"))
    taken = taken.select(F.col("number").alias("_number"), F.col("doc_id").alias("_doc_id"), "taken", "slots")
    return numbered.join(taken, (F.col("number") == F.col("_number")) & F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
        F.coalesce("slots", F.array().cast("array<double>")).alias("slots"))


def document_sizes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", F.size(white_words(F.col("text"))).cast("long").alias("size"))


def mixed_documents(docs: DataFrame, slot: str | None = None) -> DataFrame:
    """``docs`` as the mix has them: each row as many times as the mix takes its text, rounded.

    Rows that share a doc_id and a source are repeated alike.  With ``slot``, a column of that
    name holds each row's place: in its order, every stretch has the sources in proportion.
    """
    taken = mix(document_sizes(docs)).select(
        F.col("doc_id").alias("of"), F.col("source").alias("from"),
        F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int").alias("copies"), "slots")
    # Packed, so that no column of ``docs`` clashes with those here.
    rows = docs.select("doc_id", "source", F.struct(*docs.columns).alias("row"))
    same = rows["doc_id"].eqNullSafe(taken["of"]) & rows["source"].eqNullSafe(taken["from"])
    # A document's later copies start where its blocks come round again.
    place = F.get("slots", F.floor(F.col("copy") * F.size("slots") / F.col("copies")).cast("int"))
    return rows.join(taken.where("copies > 0"), same).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).select("row.*", *([place.alias(slot)] if slot else []))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document the mix takes, with its source's target."""
    return mix(document_sizes(read_documents(spark, folder))).select(
        "doc_id", "size", "source_size", "target", "taken", "source")
