"""Quality rules for documents: repetition counts and divergence from language references.

A document is compared with references of known languages by two histograms: the share of
each character class, and the share of each common word; the latter tells nothing about text in
a script that no reference is written in.  The distance is Jensen-Shannon's
(the square root of the divergence in bits, 0 to 1).  A text that is far from every language
is junk: symbol noise, shouting, word lists.  Short texts have noisy histograms, so each
comparison has a least length below which it never rejects.

All of it is column expressions on one row: no shuffle, whatever the size of the corpus.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import WHITE, let, read_documents, white_words

# Share of each class among a text's characters: lower-case letters and white space, capitals,
# digits, sentence punctuation, everything else.  German capitalises its nouns.
CLASS_SHARES = {
    "en": [0.950, 0.025, 0.005, 0.019, 0.001],
    "de": [0.920, 0.055, 0.005, 0.019, 0.001],
    "es": [0.950, 0.025, 0.005, 0.019, 0.001],
    "fr": [0.950, 0.025, 0.005, 0.019, 0.001],
}

# Approximate shares of the most common words in running text, in percent.
WORD_SHARES = {
    "en": {"the": 6.0, "of": 3.2, "and": 2.8, "to": 2.6, "in": 2.1, "a": 2.1, "is": 1.0, "that": 1.0,
           "for": 0.9, "it": 0.9, "was": 0.8, "on": 0.7, "with": 0.7, "be": 0.6, "by": 0.5, "this": 0.5},
    "de": {"der": 3.3, "die": 3.3, "und": 2.7, "in": 1.9, "den": 1.3, "von": 1.1, "zu": 1.1, "das": 1.0,
           "mit": 1.0, "sich": 0.9, "des": 0.9, "auf": 0.9, "ist": 0.9, "im": 0.8, "dem": 0.8, "nicht": 0.7},
    "es": {"de": 6.0, "la": 3.8, "que": 3.0, "el": 2.9, "en": 2.7, "y": 2.6, "a": 2.1, "los": 1.6,
           "se": 1.2, "del": 1.1, "las": 1.1, "un": 1.0, "por": 1.0, "con": 0.9, "no": 0.9, "una": 0.8},
    "fr": {"de": 4.8, "la": 3.0, "et": 2.5, "le": 2.3, "les": 2.2, "des": 1.9, "en": 1.5, "un": 1.2,
           "du": 1.2, "une": 1.1, "que": 1.0, "est": 1.0, "pour": 0.9, "qui": 0.9, "dans": 0.9, "par": 0.8},
}
WORDS = sorted({word for shares in WORD_SHARES.values() for word in shares})
SPELLINGS = [start + end for word in WORDS for start in (word, word.capitalize()) for end in ("", ",", ".")]

# Of sentences, in Western and East Asian writing.
PUNCTUATION = ".,;:!?'\"()-。，、；：！？（）「」“”‘’«»—–…"

MIN_WORDS = 10              # fewer words are no document
MAX_REPEAT_PERCENT = 20     # of the words, inside repeated passages
REPEAT_WINDOW = 5           # words of a repeated passage
MIN_CLASS_CHARS = 200       # below, the character classes never reject
MIN_COMMON_WORDS = 60       # below, the common words never reject
MAX_CLASS_DISTANCE = 0.30
MAX_SUM_OF_DISTANCES = 0.48  # of both histograms: prose with few common words stays


def passages(words: Column) -> Column:
    """A 64-bit hash of each run of ``REPEAT_WINDOW`` (five) words, in order of their starts."""
    def pair(a: Column, b: Column, ahead: int) -> Column:
        shifted = F.slice(b, F.lit(ahead + 1), F.greatest(F.size(b) - ahead, F.lit(0)))
        # The longer side pads the other with nulls; those pairs lie behind the last start.
        return F.zip_with(a, shifted, lambda x, y: F.xxhash64(x, y))

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda one: let(
        pair(one, one, 1), lambda two: let(pair(two, two, 2), lambda four: F.slice(
            pair(four, one, 4), F.lit(1), F.greatest(F.size(one) - (REPEAT_WINDOW - 1), F.lit(0))))))


def repeated_words(words: Column) -> Column:
    """How many words lie in a five-word passage that occurs twice or more in ``words``."""
    def covered(hashes: Column) -> Column:
        # Equal passages are neighbours once (hash, start) pairs are sorted.
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
        repeated = let(pairs, lambda p: F.filter(p, lambda x, i: same(x, F.get(p, i - 1)) | same(x, F.get(p, i + 1))))
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        window = F.lit(REPEAT_WINDOW)
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, i: F.least(window, F.coalesce(F.get(s, i + 1) - x, window))),
            F.lit(0), lambda total, x: total + x))

    return let(passages(words), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def class_counts(text: Column) -> Column:
    """Characters of each class in ``CLASS_SHARES``, as an array."""
    def rest(r: Column) -> Column:
        # Small letters of other alphabets, and those of scripts without case, count with the first class.
        small, *found = [F.regexp_count(r, F.lit(x)) for x in (
            r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]", r"[\p{Lu}\p{Lt}]", "[0-9]", f"[{re.escape(PUNCTUATION)}]")]
        return let(small, lambda n: F.array(
            F.length(text) - F.length(r) + n, *found, F.length(r) - n - sum(found[1:], found[0])))

    return let(F.regexp_replace(text, rf"[a-zß-öø-ÿ{WHITE}]+", ""), rest)


def in_known_script(text: Column) -> Column:
    """Whether most letters are Latin ones, which all references are written in."""
    other = F.length(F.regexp_replace(text, r"[\x00-\x7F\p{IsLatin}\P{L}]+", ""))
    return 2 * other <= F.length(text) - F.regexp_count(text, F.lit(rf"[{WHITE}]"))


def common_word_counts(words: Column) -> Column:
    """How often each of ``WORDS`` occurs in ``words``, as an array; also at the start or end of a sentence."""
    words = F.transform(F.filter(words, lambda w: w.isin(SPELLINGS)), lambda w: F.btrim(F.lower(w), F.lit(",.")))
    # With each word added once, equal words stand together and their places give the counts.
    listed = F.array(*map(F.lit, WORDS))
    ordered = F.sort_array(F.concat(words, listed))
    return let(ordered, lambda s: let(F.transform(listed, lambda w: F.array_position(s, w)), lambda p: F.transform(
        p, lambda x, i: F.coalesce(F.get(p, i + 1), F.size(s).cast("long") + 1) - x - 1)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares, 0 (equal) to 1 (nothing in common)."""
    def bits(shares: Column) -> Column:
        return F.aggregate(shares, F.lit(0.0), lambda total, x: total + F.when(x > 0, x * F.log2(x)).otherwise(0.0))

    between = F.zip_with(p, q, lambda x, y: (x + y) / 2)
    return F.sqrt(F.greatest((bits(p) + bits(q)) / 2 - bits(between), F.lit(0.0)))


def class_distance(counts: Column, n: Column) -> Column:
    """The least distance of the character classes from a language's."""
    references = F.array(*(F.array(*map(F.lit, shares)) for shares in CLASS_SHARES.values()))
    return let(F.transform(counts, lambda x: x / n), lambda shares: F.array_min(
        F.transform(references, lambda reference: jensen_shannon(shares, reference))))


def word_distance(counts: Column, n: Column) -> Column:
    """The least distance of the common words, and of the share of all others, from a language's."""
    references = F.array(*(F.struct(
        F.array(*(F.lit(WORDS.index(word)) for word in shares)).alias("words"),
        F.array(*(F.lit(share / 100) for share in shares.values()), F.lit(1 - sum(shares.values()) / 100)).alias("shares"),
    ) for shares in WORD_SHARES.values()))

    def distance(reference: Column) -> Column:
        own = F.transform(reference["words"], lambda k: F.get(counts, k) / n)
        others = lambda x: F.array(1 - F.aggregate(x, F.lit(0.0), lambda total, share: total + share))
        return let(own, lambda x: let(F.concat(x, others(x)), lambda p: jensen_shannon(p, reference["shares"])))

    return F.array_min(F.transform(references, distance))


def judge(text: Column) -> Column:
    """The measures and the verdict on ``text`` as one struct; a null text counts as empty.

    Everything is bound inside one expression, so that Spark evaluates it once per row even
    where it moves a filter on the verdict ahead of other steps.
    """
    def measured(text: Column, words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{WHITE}]"))
        n_text, n_words = F.greatest(F.length(text), F.lit(1)), F.greatest(F.size(words), F.lit(1))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.length(text).alias("n_text"),
            let(class_counts(text), lambda counts: class_distance(counts, n_text)).alias("class_distance"),
            let(common_word_counts(words), lambda counts: let(n_words, lambda n: word_distance(counts, n))).alias("word_distance"),
        )

    def verdict(m: Column, text: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
        by_class = (m["n_text"] >= MIN_CLASS_CHARS) & (m["class_distance"] > MAX_CLASS_DISTANCE)
        by_both = ((m["n_words"] >= MIN_COMMON_WORDS) & (m["class_distance"] + m["word_distance"] > MAX_SUM_OF_DISTANCES)
                   & in_known_script(text))
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
        return F.struct(*(m[name].alias(name) for name in names), failed.alias("base_failed"), (~failed & ~by_class & ~by_both).alias("kept"),
                        m["class_distance"].alias("class_distance"), m["word_distance"].alias("word_distance"))

    return let(F.coalesce(text, F.lit("")), lambda t: let(white_words(t), lambda words: let(measured(t, words), lambda m: verdict(m, t))))


def reject_junk(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with their columns as they were.

    Rows are judged one by one, so repeated rows stay or go together.
    """
    return docs.where(judge(F.col("text"))["kept"])


def quality_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures and verdict of every document."""
    return read_documents(spark, folder).select("doc_id", judge(F.col("text")).alias("judged")).select("doc_id", "judged.*")
