"""Document fingerprints by consistent weighted sampling.

A document is a set of words weighted by how often they occur. For each of the
fingerprint's places every word draws two gamma variables and a uniform one,
which depend on the word and the place only. They turn the word's weight into a
rung of a random ladder and a waiting time; the word with the shortest wait
gives the place its value. Two documents agree in a place with a probability equal to
their generalised Jaccard similarity (sum of smaller over sum of larger weights).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeweave.llm.common import table
from changeweave.operators.ranges import range_bounds, range_number

_RANK = 39  # bits of the rank that words are compared by
_DIGITS = 6  # hexadecimal digits that a fingerprint keeps of each place


def _uniform(bits: Column, skip: int, width: int) -> Column:
    """``width`` bits of a hash as a number within (0, 1)."""
    return (F.shiftrightunsigned(bits, skip).bitwiseAND(F.lit((1 << width) - 1)) + F.lit(0.5)) / float(1 << width)


def sampled(word: Column, n: Column, place: int) -> Column:
    """Rank of a word at its rung in the upper bits, the word in the lower ones, as one long.

    ``word`` is a 64-bit hash, ``n`` its occurrences. The greatest value over a
    document's words is the document's sample.

    The waiting time a of a word that occurs once is exponential. Given a, the rung
    above weight 1 is 1 + e / a and the one below is y, with e exponential and y
    uniform; the ladder's log step and a times the upper rung then both follow the
    gamma law of shape 2. Each rung climbed shortens the wait by one step. Drawn in
    this order, words that occur once, which are most, need no logarithm: their
    rank exp(-a) is the hash itself.
    """
    top = 1 << _RANK
    rank = F.shiftrightunsigned(F.xxhash64(word, F.lit(2 * place)), 64 - _RANK)
    bits, chance = F.xxhash64(word, F.lit(2 * place + 1)), (rank + F.lit(0.5)) / float(top)
    below = F.log(_uniform(bits, 0, 32))
    step = F.log(1 + F.log(_uniform(bits, 32, 32)) / F.log(chance)) - below
    height = F.log(n) - below
    climbed = height - height % step
    more = F.least(F.floor(F.pow(chance, F.exp(-climbed)) * float(top)), F.lit(top - 1))
    return F.shiftleft(F.when(n == 1, rank).otherwise(more), 63 - _RANK).bitwiseOR(
        word.bitwiseAND(F.lit((1 << 63 - _RANK) - 1)))


def fingerprints(texts: DataFrame, keys: list[str], text: str, places: int) -> DataFrame:
    """(keys, signature array<long>) of every row; a text without words has a signature of its own.

    If ``texts`` is already partitioned by some of the keys, nothing is shuffled.
    """
    words = F.split(F.translate(F.lower(text), "\t\n\x0b\x0c\r", "     "), " ")
    words = F.when(F.trim(F.translate(text, "\t\n\x0b\x0c\r", "     ")) == "", F.array(F.lit(""))).otherwise(F.array_remove(words, ""))
    counted = (texts.select(*keys, F.explode(words).alias("w"))
               .groupBy(*keys, F.xxhash64("w").alias("w")).agg(F.count("*").alias("n")))
    best = [F.max(sampled(F.col("w"), F.col("n"), i)).alias(f"s{i}") for i in range(places)]
    kept = F.lit((1 << 4 * _DIGITS) - 1)
    return counted.groupBy(*keys).agg(*best).select(
        *keys, F.array(*(F.xxhash64(f"s{i}").bitwiseAND(kept) for i in range(places))).alias("signature"))


def likeness(a: Column, b: Column) -> Column:
    """Share of places in which two signatures agree."""
    same = F.zip_with(a, b, lambda x, y: (x == y).cast("int"))
    return F.aggregate(same, F.lit(0), lambda n, x: n + x) / F.size(a)


def as_text(signature: Column) -> Column:
    return F.lower(F.array_join(F.transform(signature, lambda x: F.lpad(F.hex(x), _DIGITS, "0")), ""))


def with_next(docs: DataFrame, key: str, text: str, ranges: int) -> DataFrame:
    """(range, pos, id, text, next, real): each text with the one that follows by descending key.

    The last is followed by the first. Texts are dealt into ranges of keys; the
    first document of a range is also sent to the range before it, so that every
    follower is at hand and texts move only once (the id is derived from the order,
    so that all users of the result need the same columns). Those copies have ``real`` false.
    Keys are integers; null keys come last; rows of equal keys are ordered by text.
    """
    lowest = -(1 << 63)
    docs = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(lowest)).alias("order"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    bounds = range_bounds(docs, "order", ranges)
    docs = docs.withColumn("range", range_number(F.col("order"), bounds))
    tops = sorted(docs.groupBy("range").agg(F.max("order")).collect())
    copies = docs.sparkSession.createDataFrame(
        [(top, tops[(i + 1) % len(tops)][0], i == len(tops) - 1) for i, (_, top) in enumerate(tops)],
        "order long, above int, last boolean")
    own = F.struct(F.col("range"), F.lit(None).cast("boolean").alias("wrapped"))
    also = F.struct(F.col("above").alias("range"), F.col("last").alias("wrapped"))
    dealt = (docs.join(F.broadcast(copies), "order", "left")
             .select("order", "text", F.explode(F.when(F.col("above").isNull(), F.array(own)).otherwise(F.array(own, also))).alias("to"))
             .select("to.range", "to.wrapped", "order", "text"))
    inside = Window.partitionBy("range").orderBy(F.coalesce("wrapped", F.lit(False)), F.desc("order"), "text")
    return (dealt.repartition(max(1, len(tops)), "range")
            .select("range", F.row_number().over(inside).alias("pos"), F.when(F.col("order") != lowest, F.col("order")).alias("id"), "text",
                    F.lead("text").over(inside).alias("next"), F.col("wrapped").isNull().alias("real")))


def edited(text: Column, following: Column) -> Column:
    """The text with its last half (rounded down) replaced by as much of the start of the next."""
    half = F.floor(F.char_length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.char_length(text) - half), F.substring(following, F.lit(1), half))


def compared(docs: DataFrame, key: str = "doc_id", text: str = "text", places: int = 32) -> DataFrame:
    """Fingerprints of every text and of an edited form, and how alike it is to that and to the next text.

    Returns (key, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next). Null texts count as empty; texts without words are
    alike to each other only. A single document follows itself. Repeated rows stay
    repeated; other columns are ignored.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = with_next(docs, key, text, ranges).withColumn("edited", edited(F.col("text"), F.col("next")))
    sides = rows.select("range", "pos", F.posexplode(F.array("text", "edited")).alias("side", "t")).where("t is not null")
    signed = fingerprints(sides.select("range", (2 * F.col("pos") + F.col("side")).alias("at"), "t"), ["range", "at"], "t", places)
    inside = Window.partitionBy("range").orderBy("at")
    signed = (signed.withColumn("changed", F.lead("signature", 1).over(inside))
              .withColumn("following", F.lead("signature", 2).over(inside))
              .where("at % 2 = 0").withColumn("pos", (F.col("at") / 2).cast("int")))
    facts = rows.where("real").select("range", "pos", F.col("id").alias(key), F.char_length("text").cast("long").alias("n_chars"),
                                      F.sha2(F.col("edited"), 256).alias("edited_sha256"))
    return facts.join(signed, ["range", "pos"]).select(
        key, "n_chars", "edited_sha256", as_text(F.col("signature")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("signature"), F.col("changed")).alias("near_edited"),
        likeness(F.col("signature"), F.col("following")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with their edited forms and neighbours."""
    return compared(table(spark, data_dir, "documents").select("doc_id", "text"))
