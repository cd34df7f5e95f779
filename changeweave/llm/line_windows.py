"""Remove passages that repeat, by overlapping windows of three sentences.

Lines are split at sentence ends, and every three consecutive sentences are
hashed, as are one or two that hold over 50 words. Where a window occurs more than
once in the whole corpus, its later occurrences are covered; covered positions
merge into passages, which are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeweave.llm.common import packed, stored, table, unpacked

#: Where a sentence ends within a line; initials and numbers of one digit don't end one.
ENDS = r"""(?<=[\p{L}\p{N}]{2}[.!?\u2026]["'\u201d\u2019)]{0,1} )(?=[^ ])|(?<=[\u3002\uff01\uff1f])(?=.)"""
LONG = 50  # words; a passage of more is found even if it has fewer sentences than a window


def sentences_of(text: Column) -> Column:
    """(line, s) of every sentence, each with the space after it."""
    return F.flatten(F.transform(F.split(text, "\n"), lambda l, i: F.transform(
        F.split(l, ENDS), lambda s: F.struct(i.alias("line"), s.alias("s")))))


def sentence_windows(docs: DataFrame, key: str, text: str, sentences: int) -> DataFrame:
    """(id, pos, size, a, b): two hashes of each run of ``sentences`` sentences that isn't blank.

    A shorter text is one run. Shorter runs of over ``LONG`` words are added.
    Space after a sentence doesn't count.
    """
    split = (docs.where(F.col(text).isNotNull())
             .select(F.col(key).alias("id"), F.transform(sentences_of(F.col(text)), lambda x: F.rtrim(x["s"])).alias("s"))
             .select("id", "s", F.size("s").alias("n"),
                     F.transform("s", lambda x: F.length(x) - F.length(F.translate(x, " ", "")) + 1).alias("words")))

    def run(i: Column, size: Column) -> Column:
        part = F.slice("s", i + 1, size)
        return F.struct(i.alias("pos"), size.alias("size"), F.xxhash64(part).alias("a"), F.hash(part).alias("b"),
                        F.exists(part, lambda x: x != "").alias("filled"))

    whole = F.least("n", F.lit(sentences))
    runs = [F.transform(F.sequence(F.lit(0), F.col("n") - whole), lambda i: run(i, whole))]
    for size in range(1, sentences):
        words = lambda i: sum((F.get("words", i + j) for j in range(1, size)), F.get("words", i))
        long = F.filter(F.sequence(F.lit(0), F.col("n") - 1), lambda i: (F.col("n") > size) & (words(i) > LONG))
        runs.append(F.transform(long, lambda i: run(i, F.lit(size))))
    return (split.select("id", F.explode(F.concat(*runs)).alias("w")).where("w.filled")
            .select("id", "w.pos", "w.size", "w.a", "w.b"))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", sentences: int = 3) -> DataFrame:
    """``docs`` with later copies of repeated windows cut from ``text``; adds n_lines and n_removed.

    n_removed counts the lines that lost all or part of their text. Occurrences are
    ordered by key and position; where a later one overlaps the first, only what lies
    beyond the first is cut. Null texts (0 lines) stay as they are. Rows that repeat a
    key are treated alike; a row without a key is left alone. Columns named n_lines and
    n_removed are replaced.

    A window that holds over a thousandth of all occurrences would gather in one task
    of the join. There are less than a thousand such windows, so they are broadcast.
    """
    seen = stored(sentence_windows(docs.where(F.col(key).isNotNull()), key, text, sentences), "windows")
    first = (seen.groupBy("a", "b").agg(F.min(F.struct("id", "pos")).alias("first"), F.count("*").alias("n"))
             .where("n > 1"))
    frequent = F.broadcast(first.where(F.col("n") * 1000 > seen.count()))
    repeats = seen.join(frequent, ["a", "b"]).unionByName(
        seen.join(frequent, ["a", "b"], "left_anti").join(first, ["a", "b"]))
    begin = F.when(F.col("id") == F.col("first.id"), F.greatest("pos", F.col("first.pos") + F.col("size"))).otherwise(F.col("pos"))
    covered = (repeats.where(F.struct("id", "pos") > F.col("first"))
               .groupBy(F.col("id").alias("_id"))
               .agg(F.collect_set(F.struct(begin.alias("start"), (F.col("pos") + F.col("size")).alias("end"))).alias("_at")))
    rows = packed(docs, F.col(key).alias("_key")).join(covered, F.col("_key") == F.col("_id"), "left")
    whole = F.col("_row").getField(text)
    found = F.col("_at").isNotNull() & whole.isNotNull()
    places = F.array_distinct(F.flatten(F.transform("_at", lambda r: F.sequence(r["start"], r["end"] - 1))))
    line = lambda p: F.get("_s", p)["line"]
    joined = F.transform("_kept", lambda p, i: F.concat(
        F.when((i > 0) & (line(p) != line(F.get("_kept", i - 1))), "\n").otherwise(""), F.get("_s", p)["s"]))
    cut = (rows.withColumns({"_s": F.when(found, sentences_of(whole)), "_gone": F.when(found, places)})
           .withColumn("_kept", F.array_except(F.sequence(F.lit(0), F.size("_s") - 1), "_gone"))
           .withColumn("n_lines", F.when(whole.isNull(), 0).otherwise(F.size(F.split(whole, "\n"))))
           .withColumn("n_removed", F.when(found, F.size(F.array_distinct(F.transform("_gone", line)))).otherwise(0))
           .withColumn("_row", F.col("_row").withField(f"`{text}`", F.when(found, F.array_join(joined, "")).otherwise(whole))))
    return unpacked(cut, docs.columns, "n_lines", "n_removed")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages seen earlier."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeats(docs)
