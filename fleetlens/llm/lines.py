"""Removes passages that repeat across documents: runs of lines, cut by content or by length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.staging import Staging


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def passages(text: Column, long_words: int) -> Column:
    """An array of (``first``, ``last``, ``hash``): the runs of lines to look for in other documents.

    These are

    - content-defined chunks of two lines or more.  A new chunk begins where the
      rolling hash over two line hashes is lower than a line before and a line
      after, so the same run of lines is cut alike wherever it stands;
    - lines of ``long_words`` words or more, each a chunk of its own;
    - from each line with words, the shortest run onwards and the shortest run
      backwards that reach ``long_words`` words.  Together they cover every line
      of any longer run, so none that two documents share is missed.
    """
    def mark(line: Column) -> Column:
        words = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))
        return F.struct(F.xxhash64(line).alias("hash"), words.alias("words"))

    def cut(marks: Column) -> Column:
        def begins(i: Column) -> Column:
            def long(k: Column) -> Column:
                return F.get(marks, k)["words"] >= long_words

            def rolled(k: Column) -> Column:
                return F.xxhash64(F.get(marks, k - 1)["hash"], F.get(marks, k)["hash"])
            lowest = (rolled(i) < rolled(i - 1)) & ((i == F.size(marks) - 1) | (rolled(i) < rolled(i + 1)))
            return (i == 0) | long(i) | long(i - 1) | lowest
        worded = F.filter(F.transform(marks, lambda m, i: F.struct(i.alias("at"), m["words"].alias("words"))),
                          lambda line: line["words"] > 0)
        return F.struct(F.filter(F.sequence(F.lit(0), F.size(marks) - 1), begins).alias("starts"), marks.alias("marks"),
                        worded.alias("onwards"), F.reverse(worded).alias("backwards"))

    def span(first: Column, last: Column) -> Column:  # one number, as Spark finds distinct numbers by hashing
        return F.shiftleft(first.cast("long"), 32) + last

    def reach(lines: Column) -> Column:
        def run(line: Column, k: Column) -> Column:
            # Each line has a word, so a run never takes more than long_words lines.
            taken = F.aggregate(
                F.slice(lines, k + 1, F.lit(long_words)), F.struct(F.lit(0).alias("words"), line["at"].alias("end")),
                lambda so_far, more: F.when(so_far["words"] >= long_words, so_far).otherwise(
                    F.struct((so_far["words"] + more["words"]).alias("words"), more["at"].alias("end"))),
                lambda whole: F.when(whole["words"] >= long_words, whole["end"]))
            return bound(taken, lambda end: F.when(
                end.isNotNull(), span(F.least(line["at"], end), F.greatest(line["at"], end))))
        return F.transform(lines, lambda line, k: F.when(line["words"] < long_words, run(line, k)))

    def assemble(given: Column) -> Column:
        starts, marks = given["starts"], given["marks"]

        def chunk(start: Column, k: Column) -> Column:
            last = F.coalesce(F.get(starts, k + 1), F.size(marks)) - 1
            return F.when((last > start) | (F.get(marks, start)["words"] >= long_words), span(start, last))
        spans = F.concat(F.transform(starts, chunk), reach(given["onwards"]), reach(given["backwards"]))

        def describe(at: Column) -> Column:
            first, last = F.shiftright(at, 32).cast("int"), at.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")
            return F.struct(first.alias("first"), last.alias("last"),
                            F.xxhash64(F.slice(marks["hash"], first + 1, last - first + 1)).alias("hash"))
        return F.transform(F.array_distinct(F.array_compact(spans)), describe)

    marked = F.transform(F.split(text, "\n", -1), mark)
    return F.when(text.isNotNull(), bound(bound(marked, cut), assemble))


def drop_repeated_passages(docs: DataFrame, long_words: int = 50, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Remove multi-line and long passages that an earlier document already holds.

    Every run of whole lines with ``long_words`` words or more that occurs in
    several documents stays in the one with the smallest id and goes from the
    others, unless that one loses a part of it to an even earlier document; so do shorter runs of two lines or more that are cut alike (see
    ``passages``).  Hashes of the runs tell which may repeat; these are
    grouped by digest and full text, so only equal bytes count as repeats.
    Short single lines are never removed on their own.

    Returns one row per input row: the id, ``text`` without the passages and
    ``n_removed``, the number of places where lines were taken out.  A null text
    stays null; a text that repeats as a whole becomes empty.  Rows that share
    an id are one document, so their passages are no repeats of each other.
    Rows with a null id stay as they are.
    """
    staged = Staging(docs.sparkSession, "repeated-passages")
    # Rows that share an id can differ in text, so places in a text go by both.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("version"))
    found = staged.table(rows.where(F.col("id").isNotNull())
                         .select("id", "version", F.inline(passages(F.col("text"), long_words))), "found")

    def repeated(runs: DataFrame, *keys: str) -> DataFrame:
        return (runs.groupBy(*keys).agg(F.min("id").alias("keeper"), F.max("id").alias("last_id"))
                .where(F.col("keeper") < F.col("last_id")).select(keys[0], "keeper"))

    likely = (found.join(repeated(found, "hash"), "hash", "left_semi")
              .groupBy("id", "version").agg(F.collect_set(F.struct("first", "last")).alias("runs")))
    lines = F.split("text", "\n", -1)

    def bodies_of(lines: Column) -> Column:
        return F.transform("runs", lambda run: F.struct(run.alias("run"), F.array_join(
            F.slice(lines, run["first"] + 1, run["last"] - run["first"] + 1), "\n").alias("body")))

    # What repeats grows with the corpus, so this and the last join are planned as shuffles at every size.
    bodies = staged.table(
        rows.join(likely.hint("shuffle_merge"), ["id", "version"])
        .select("id", "version", F.inline(bound(lines, bodies_of))).withColumn("digest", F.sha2("body", 256)), "bodies")
    keepers = staged.table(repeated(bodies, "digest", "body"), "keepers")
    copies = staged.table(bodies.select("id", "version", "run", "digest").join(keepers.select("digest", "keeper"), "digest"), "copies")

    def taken_lines(copies: DataFrame) -> DataFrame:
        lines_of = F.transform(F.collect_set("run"), lambda run: F.sequence(run["first"], run["last"]))
        return (copies.where(F.col("id") > F.col("keeper")).groupBy("id", "version")
                .agg(F.array_distinct(F.flatten(lines_of)).alias("taken")))

    # A run goes only if its keeper keeps it whole, even if all that could go did.
    own = copies.where(F.col("id") == F.col("keeper")).join(taken_lines(copies), ["id", "version"], "left")
    touched = F.arrays_overlap("taken", F.sequence("run.first", "run.last"))
    whole = own.where(~F.coalesce(touched, F.lit(False))).select("digest").distinct()
    gone = staged.table(taken_lines(copies.join(whole, "digest", "left_semi")), "gone")
    for name in ("found", "bodies", "keepers", "copies"):
        staged.drop(name)
    cut = rows.join(gone.hint("shuffle_merge"), ["id", "version"], "left")
    text = bound(lines, lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "taken"), lambda i: F.get(lines, i)), "\n"))
    places = F.size(F.array_except("taken", F.transform("taken", lambda i: i + 1)))
    return cut.select(
        F.col("id").alias(id_col),
        F.when(F.col("taken").isNull(), F.col("text")).otherwise(text).alias("text"),
        F.when(F.col("taken").isNull(), 0).otherwise(places).alias("n_removed"))
