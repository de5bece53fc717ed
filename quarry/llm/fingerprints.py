"""Document fingerprints by one-permutation MinHash with optimal densification.

A text's five-word shingles are hashed once.  The top bits of a hash name its bin, and each
bin keeps its least hash.  An empty bin borrows from the first filled bin of a random order
of its own, the same order for every document, which keeps the estimate unbiased.  Of each
bin only four low-order bits are stored, one hexadecimal digit per bin.  Unequal bins agree in
these bits one time in 16; the likeness is corrected for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.columns import let, read_documents, white_words
from quarry.llm.quality import passages

BINS = 256
BIN_SHIFT = 56                 # a hash's top 8 bits are its bin
DRAWS = 8                      # donors drawn for an empty bin before all filled ones are ranked
CHANCE = 1 / 16                # that two different bins show the same digit


def shingles(text: Column) -> Column:
    """Hashes of all five-word passages; of the whole text if it has fewer words, none without words."""
    return let(white_words(text), lambda w: F.when(F.size(w) >= 5, passages(w)).when(
        F.size(w) > 0, F.array(F.xxhash64(F.array_join(w, " ")))).otherwise(F.array().cast("array<bigint>")))


def fingerprint(text: Column) -> Column:
    """The fingerprint of ``text`` as 256 hexadecimal digits; empty for a text without words.

    Equal texts have equal fingerprints, a null text that of an empty one.
    """
    bins = F.sequence(F.lit(0), F.lit(BINS - 1))
    bin_of = lambda h: F.shiftright(h, BIN_SHIFT).cast("int") + BINS // 2
    # The least number of each bin, set among the hashes, stands right before the bin's least hash.
    marks = F.transform(bins, lambda b: F.shiftleft((b - BINS // 2).cast("long"), BIN_SHIFT))

    def least(ordered: Column) -> Column:
        at = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1),
                      lambda i: F.get(ordered, i).bitwiseAND(F.lit((1 << BIN_SHIFT) - 1)) == 0)
        return F.transform(at, lambda i: F.when(bin_of(F.get(ordered, i + 1)) == bin_of(F.get(ordered, i)), F.get(ordered, i + 1)))

    def dense(own: Column) -> Column:
        filled = F.filter(own, lambda h: h.isNotNull())

        def borrowed(others: Column) -> Column:
            drawn = lambda b: [F.get(own, F.pmod(F.xxhash64(b, F.lit(k)), F.lit(BINS)).cast("int")) for k in range(DRAWS)]
            ranked = lambda b: F.array_min(F.transform(others, lambda h: F.struct(F.xxhash64(b, bin_of(h)), h.alias("h"))))["h"]
            return F.transform(own, lambda h, b: F.coalesce(h, *drawn(b), ranked(b)))

        return let(filled, lambda x: F.when(F.size(x) == BINS, own).when(F.size(x) > 0, borrowed(x)))

    # Hashed with its bin, a hash that several bins borrow shows each another digit.
    digit = lambda h, b: F.substr(F.lit("0123456789abcdef"), F.xxhash64(h, b).bitwiseAND(F.lit(15)).cast("int") + 1, F.lit(1))
    values = let(F.sort_array(F.concat(F.array_distinct(shingles(text)), marks)), least)
    return F.coalesce(F.array_join(F.transform(let(values, dense), digit), ""), F.lit(""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles of two fingerprints' texts, 0 to 1.

    Two texts without words are alike (1); such a text is unlike any other (0).
    """
    same = F.aggregate(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x)
    corrected = (same / BINS - CHANCE) / (1 - CHANCE)
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(F.greatest(corrected, F.lit(0.0)))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next``: the ``columns`` of the following row in order of doc_id and text.

    The last row is followed by the first.  Rows are dealt into ranges of doc_id, and the
    first row of each range goes to the range before it as well, so each text moves once.
    A null doc_id comes first.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    keys = docs.select(key.alias("key"))
    bounds = sorted(set(keys.approxQuantile("key", [k / parts for k in range(1, parts)], 0.2 / parts))) if parts > 1 else []
    part = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("key"))) if bounds else F.lit(0)
    # One row per range, at most as many as there are shuffle partitions.
    first = [(r["part"], r["key"]) for r in keys.groupBy(part.alias("part")).agg(F.min("key").alias("key")).orderBy("part").collect()]
    if not first:
        return docs.withColumn("next", F.struct(*columns))
    guests = F.create_map(*(F.lit(x) for i, (_, k) in enumerate(first) for x in (k, first[i - 1][0])))
    # A range's guests follow its own rows.
    places = F.array_compact(F.array(
        F.struct(part.alias("part"), F.lit(0).alias("guest")),
        F.when(F.map_contains_key(guests, F.col("key")), F.struct(F.element_at(guests, F.col("key")).alias("part"), F.lit(1).alias("guest")))))
    order = Window.partitionBy("place.part").orderBy("place.guest", "key", "text")
    return (docs.withColumn("key", key).withColumn("place", F.explode(places))
            .withColumn("next", F.lead(F.struct(*columns)).over(order)).where("place.guest = 0").drop("key", "place"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents, of an edited version of each, and their likeness.

    The edit replaces the last quarter of a text by as much from the start of the next
    document.  A null text counts as empty.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(rows.withColumn("fingerprint", fingerprint(F.col("text"))), ["text", "fingerprint"])
    n = F.length("text")
    cut = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next.text", F.lit(1), cut))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint", F.col("next.fingerprint").alias("next"))
    rows = rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                       fingerprint(F.col("edited")).alias("edited_fingerprint"), "next")
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next")).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, compared with an edited version's and the next document's."""
    return compare_with_edits(read_documents(spark, folder))
