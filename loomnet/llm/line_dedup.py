"""Removal of lines that repeat an earlier line, also with small changes.

Everything here is DataFrame functions: a line is a sorted array of word numbers, and only
these, never lines, are compared across documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomnet.llm.schemas import free_names
from loomnet.session import materialize
from loomnet.sources.tables import read_table

SLOT_BITS = 18
HASH_BITS = 27
LONG_LINE = 48
#: Places are marked in a table of so many words of 64 marks.
MARK_BITS = 18


def word_counts(docs: DataFrame) -> Column:
    """One character for each slot of word hashes, which rises with how often its words occur.

    The text has a fixed size, whatever the number of words: rare words share slots, and only
    the order in which words are compared depends on it, never a result.
    """
    slots, block = 1 << SLOT_BITS, 1 << 10
    words = docs.select(F.explode(F.split(F.translate(F.lower("text"), "\n", " "), " ")).alias("word"))
    seen = words.select(F.xxhash64("word").bitwiseAND(F.lit(slots - 1)).alias("slot"), F.lit(1).alias("n"))
    every = docs.sparkSession.range(slots).select(F.col("id").alias("slot"), F.lit(0).alias("n"))
    counts = seen.unionByName(every).groupBy("slot").agg(F.sum("n").alias("n"))
    level = F.char(F.least(F.floor(F.log2(F.col("n") + 1)), F.lit(31)) + 64)
    parts = counts.groupBy((F.col("slot") / block).cast("int").alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("slot", level.alias("level")))).alias("levels"))
    rows = parts.select("part", F.array_join("levels.level", "").alias("levels")).collect()  # slots / block rows
    return F.lit("".join(r["levels"] for r in sorted(rows)).encode())


def line_words(line: Column, counts: Column) -> Column:
    """The distinct words of a line between spaces, in lower case, as numbers, the rarest first."""
    def number(h: Column) -> Column:
        slot = h.bitwiseAND(F.lit((1 << SLOT_BITS) - 1)).cast("int")
        level = F.ascii(F.substring(counts, slot + 1, 1).cast("string")) - 80
        return (level * (1 << HASH_BITS) + F.shiftrightunsigned(h, 64 - HASH_BITS)).cast("int")

    hashes = F.transform(F.array_remove(F.split(F.lower(line), " "), ""), lambda word: F.xxhash64(word))
    return F.sort_array(F.array_distinct(F.transform(F.array_distinct(hashes), number)))


def word_bits(words: Column) -> Column:
    """64 bits, each telling whether an odd number of the words falls on it."""
    bit = lambda w: F.call_function("shiftleft", F.lit(1).cast("long"), w.bitwiseAND(F.lit(63)))
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(bit(w)))


def more_bits(words: Column) -> Column:
    """The bits of about half the words, for lines so long that 64 bits for all words look alike; else 0."""
    half = F.filter(words, lambda w: w.bitwiseAND(F.lit(64)) != 0)
    return F.when(F.size(words) >= LONG_LINE, word_bits(half)).otherwise(F.lit(0).cast("long"))


def different_bits(a: str, b: str) -> Column:
    """At least how many words are in only one of two lines: both halves count where both lines have them."""
    every, half = (F.col(f"{a}.{k}").bitwiseXOR(F.col(f"{b}.{k}")) for k in ("bits", "more"))
    both = (F.col(f"{a}.more") != 0) & (F.col(f"{b}.more") != 0)
    return F.when(both, F.bit_count(every.bitwiseXOR(half)) + F.bit_count(half)).otherwise(F.bit_count(every))


def with_marks(lines: DataFrame, places: DataFrame) -> DataFrame:
    """``lines`` with a column ``marked``: true for every line at one of ``places`` and for few others.

    The marks are a table of fixed size that every task gets, so lines that are surely elsewhere
    need not be shuffled to find that out.
    """
    place = F.xxhash64("doc_id", "line_no")
    word, bit = F.shiftrightunsigned(place, 64 - MARK_BITS), place.bitwiseAND(F.lit(63)).cast("int")
    marks = places.groupBy(word.alias("mark_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("marks"))
    found = lines.join(F.broadcast(marks), word == F.col("mark_word"), "left")
    return found.withColumn("marked", F.coalesce(F.getbit("marks", bit) == 1, F.lit(False))).drop("mark_word", "marks")


def verified(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Places of the later lines of those ``pairs`` that share 80% of their words."""
    x = words.select(F.col("place").alias("earlier"), F.col("words").alias("x"))
    y = words.select(F.col("place").alias("later"), F.col("words").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    found = pairs.join(x, "earlier").join(y, "later").filter(9 * common >= 4 * (F.size("x") + F.size("y")))
    return materialize(found.select("later").distinct(), "similar_lines")


def alike(pairs: DataFrame, firsts: DataFrame) -> DataFrame:
    """Places (doc_id, line_no) of the later lines of those ``pairs`` that share 80% of their words.

    One similar line is enough, so each line is first compared with the one whose bits differ
    least; only lines for which that fails are compared with all others.
    """
    pairs = materialize(pairs.groupBy("later", "earlier").agg(F.min("apart").alias("apart")), "line_pairs")
    nearest = pairs.groupBy("later").agg(F.min(F.struct("apart", "earlier")).alias("nearest")).select("later", "nearest.earlier")
    nearest = materialize(nearest, "nearest_lines")

    def line_words_of(asked: DataFrame) -> DataFrame:
        asked = asked.select(F.explode(F.array("earlier", "later")).alias("place")).distinct().select("place.*")
        asked = materialize(asked, "asked_lines")  # its known size lets Spark broadcast it if it is small
        words = with_marks(firsts.select("doc_id", "line_no", "words"), asked).filter("marked").join(asked, ["doc_id", "line_no"])
        return materialize(words.select(F.struct("doc_id", "line_no").alias("place"), "words"), "line_words")

    found = verified(nearest, line_words_of(nearest))
    rest = pairs.join(found, "later", "left_anti").join(nearest, ["later", "earlier"], "left_anti").select("later", "earlier")
    rest = materialize(rest, "open_pairs")
    return found.unionByName(verified(rest, line_words_of(rest))).select("later.*")


def candidates(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """Pairs of places with a common ``key`` whose sizes and word bits allow 80% common words, and how many bits differ.

    Sets of a and b words that share 80% differ in at most (a + b) / 9 words, and so do their
    bits. Lines with a negative size are found by others but look for none themselves.
    """
    a, b = earlier.alias("a"), later.alias("b")
    before = (F.col("a.doc_id") < F.col("b.doc_id")) | ((F.col("a.doc_id") == F.col("b.doc_id")) & (F.col("a.line_no") < F.col("b.line_no")))
    n, m = F.abs("a.n"), F.col("b.n")
    fits = (9 * F.abs(n - m) <= n + m) & (9 * different_bits("a", "b") <= n + m)
    if "at" in earlier.columns:  # what follows the common word must still hold the needed number of words
        fits = (9 * F.least(n - F.col("a.at"), m - F.col("b.at")) >= 4 * (n + m)) & fits
    pairs = a.join(b, (F.col(f"a.{key}") == F.col(f"b.{key}")) & fits & before)
    return pairs.select(F.struct("a.doc_id", "a.line_no").alias("earlier"), F.struct("b.doc_id", "b.line_no").alias("later"),
                        different_bits("a", "b").cast("int").alias("apart"))


def similar_earlier(firsts: DataFrame) -> DataFrame:
    """Places (doc_id, line_no) of the distinct lines that resemble an earlier one.

    ``firsts`` has doc_id, line_no, words (the rarest first), their number n and their bits for
    every distinct line. Lines are first compared with the earliest one that has three of their
    rarest words in a row, which settles large groups of near copies in one pass. Lines still
    open then meet every earlier line that has a word in common among the first fifth of both.
    """
    place = ["doc_id", "line_no"]
    runs = F.transform(F.sequence(F.lit(0), F.lit(2)), lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(3)]))
    runs = firsts.select(*place, "n", "bits", "more", F.explode(F.array_distinct(runs)).alias("run")).repartition("run")
    leaders = runs.groupBy("run").agg(F.min(F.struct(*place, "n", "bits", "more")).alias("first")).select("run", "first.*")
    settled = alike(candidates(leaders, runs, "run"), firsts)

    asks = with_marks(firsts, settled)
    known = asks.filter("marked").join(settled.withColumn("settled", F.lit(True)), place, "left")
    asks = asks.filter("not marked").withColumn("settled", F.lit(False)).unionByName(known)
    size = F.when(F.col("settled"), -F.col("n")).otherwise(F.col("n"))
    start = F.slice("words", 1, (F.col("n") - F.ceil(F.col("n") * 4 / 5) + 1).cast("int"))
    heads = asks.select(*place, size.alias("n"), "bits", "more", F.posexplode(start).alias("at", "word"))
    return settled.unionByName(alike(candidates(heads, heads, "word"), firsts))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents without the lines that repeat an earlier one.

    Adds ``n_lines`` and ``n_removed`` and replaces ``text``. Earlier means a smaller doc_id, or
    the same document further up. Lines are alike if their sets of words share 80% (regardless
    of case and order), so a line of nine words or more is also found with one word changed.
    Words are compared by numbers of 32 bits. Lines without words stay. Lines are judged on the
    input, not on what is left: of equal lines the first stays, unless it resembles another. A
    null text stays null and has no lines; documents without an id take no part in near copies.
    """
    docs = docs.drop("n_lines", "n_removed")
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).filter("trim(line) <> ''")
    words = line_words(F.col("line"), word_counts(docs))
    firsts = lines.groupBy(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b")).agg(
        F.min(F.struct("doc_id", "line_no")).alias("place"), F.first(words).alias("words"))
    firsts = materialize(firsts.select("place.*", "words", F.size("words").alias("n"), word_bits(F.col("words")).alias("bits"), more_bits(F.col("words")).alias("more")), "distinct_lines")
    new = firsts.select("doc_id", "line_no").join(similar_earlier(firsts), ["doc_id", "line_no"], "left_anti")
    kept_id, kept_lines = free_names(docs, "kept_id", "kept")
    kept = new.groupBy(F.col("doc_id").alias(kept_id)).agg(F.collect_set("line_no").alias(kept_lines))
    all_lines = F.split("text", "\n")
    stays = lambda line, i: (F.trim(line) == "") | F.array_contains(F.coalesce(kept_lines, F.array().cast("array<int>")), i)
    left = F.filter(all_lines, stays)
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept[kept_id]), "left").withColumns({
        "text": F.array_join(left, "\n"), "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(all_lines)).cast("long"),
        "n_removed": F.when(F.col("text").isNull(), 0).otherwise(F.size(all_lines) - F.size(left)).cast("long")}).drop(kept_id, kept_lines)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without repeated lines."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
