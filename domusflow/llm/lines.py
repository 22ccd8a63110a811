"""Fuzzy line deduplication: one occurrence of each group of alike lines stays.

1. Lines are normalised (case, punctuation, spacing) and exact copies counted.
2. A changed word alters three runs of three neighbouring words.  So if a line of
   n words is within a fifth of them of another line, it has at most 3 n / 5 runs
   that the other lacks.  Lines with more runs that occur nowhere else are alike no
   other line and go no further.  In any common order of all runs, the first
   3 n / 5 + 1 of two alike lines have one in common.  Those that other lines have
   too are the keys of a line; runs of one line come first and frequent ones last.
3. Lines with a common key are candidates, verified by the edit distance between
   their words.
4. Of every connected group of lines, the first occurrence stays.

Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domusflow.llm.classes import alike_classes
from domusflow.llm.tables import fresh_name, materialize, stored
from domusflow.operators.joins import bounded
from domusflow.settings import broadcast_row_limit

LEAST_WORDS = 1
SIMILARITY = 0.8
FREQUENT = 8
FREQUENT_RUNS = 5000
ORDERS = 3


def normalised(text: Column) -> Column:
    """Lower-case lines without ASCII punctuation."""
    return F.regexp_replace(F.lower(text), r"[!-/:-@\[-`{-~\t\r]+", "")


def _word_code(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(0xD000)) + 1


def _word_letters(line: Column) -> Column:
    """A string with one letter for each word, so that the edit distance of two
    such strings counts words."""
    codes = F.transform(F.split(line, " "), lambda w: F.lpad(F.hex(_word_code(w)), 4, "0"))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def _word_bits(line: Column, part: int) -> Column:
    """One of two numbers that have a bit for each word of a line.  An edit changes
    two bits of both at most."""
    def bit(word: Column) -> Column:
        code = _word_code(word)
        return F.when(code % 2 == part, F.call_function(
            "shiftleft", F.lit(1).cast("long"), (F.floor(code / 2) % 64).cast("int"))).otherwise(
            F.lit(0).cast("long"))

    return F.aggregate(F.split(line, " "), F.lit(0).cast("long"),
                       lambda bits, word: bits.bitwiseOR(bit(word)))


def _occurrences(docs: DataFrame, key: str, text: str, least_words: int) -> DataFrame:
    """Every line that takes part: its document (key and text hash), place and
    normalised form."""
    # The whole text is normalised at once: what follows may evaluate a line's
    # own expressions several times.  An inner explode would split it again, to
    # leave out empty lists.
    lines = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("version"),
                        F.posexplode_outer(F.split(normalised(F.col(text)), "\n"))
                        .alias("place", "line")).withColumn("line", F.trim("line"))
    return (lines.where((_n_words(F.col("line")) >= least_words) & (F.col("line") != ""))
            .withColumn("node", F.xxhash64("line")))


def _n_words(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _distinct_lines(lines: DataFrame) -> DataFrame:
    """One occurrence of each line, with its number of ``copies``.  Only hashes
    are grouped; the texts of lines stay where they are."""
    mark = F.xxhash64("doc", "version", "place")
    repeated, _ = bounded(lines.groupBy("node").agg(F.count(F.lit(1)).alias("copies"),
                                                    F.min(mark).alias("first"))
                          .where("copies > 1"))
    return (lines.join(repeated, "node", "left").where(F.col("first").isNull()
                                                       | (F.col("first") == mark))
            .select("node", "line", F.coalesce("copies", F.lit(1)).alias("copies")))


def word_runs(lines: DataFrame, together: int) -> DataFrame:
    """``node`` and ``size`` of ``lines`` with each ``run`` of ``together`` neighbouring
    words as a number.  Blank words stand beyond both ends of a line."""
    blanks = F.lit(" " * (together - 1))
    words = lines.select("node", "size", F.split(F.concat(blanks, "line", blanks), " ")
                         .alias("words"))
    # An inner explode would split the line again, to leave out empty lists.
    places = words.select("*", F.posexplode_outer("words").alias("at", "word"))
    following = [F.get("words", F.col("at") + i) for i in range(1, together)]
    return (places.where(F.col("at") < F.col("size") + (together - 1))
            .select("node", "size", F.xxhash64("word", *following).alias("run")))


def _edits(words: Column, similarity: float) -> Column:
    """The most edits between alike lines of which the longer has ``words``."""
    return F.floor(words * (1 - similarity) + 1e-9).cast("int")


def _run_length(similarity: float) -> int:
    # Alike lines must have a run in common, also if every edit is a new word
    # in the middle of other runs.
    return 3 if similarity >= 0.7 else 2 if similarity >= 0.5 else 1


def _lacking(similarity: float) -> Column:
    """The most runs of a line of ``size`` words that an alike line can lack."""
    # An edit that makes the other line longer breaks one run less of this one,
    # so a line's own length bounds what the other can lack.
    return F.floor(F.col("size") * (_run_length(similarity) * (1 - similarity)) + 1e-9).cast("int")


def _short(run: str) -> Column:
    """The 40 bits of a run by which runs are counted."""
    return F.col(run).bitwiseAND(F.lit(2 ** 40 - 1))


def _repeated_runs(lines: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """The runs of ``lines`` that occur again (``node``, ``size``, ``run``) and how often
    each does (``short``, ``count``).

    Those that occur again leave a small table of bits, which is broadcast.  Where
    hashes meet, a run counts as repeated that is not, which does no harm.
    """
    runs = word_runs(lines, _run_length(similarity))
    counts = stored(runs.groupBy(_short("run").alias("short")).count().where("count > 1"))
    n_words = min(max(1, counts.count() // 8), broadcast_row_limit(lines.sparkSession))
    word = (F.shiftright("short", 6) % n_words).alias("word")
    # Three bits a run let few others pass.
    mask = F.expr(" | ".join(f"shiftleft(1L, cast(shiftright(short, {at}) & 63 as int))"
                             for at in (0, 17, 34)))
    bits = counts.groupBy(word).agg(F.bit_or(mask).alias("bits"))
    again = (runs.withColumn("short", _short("run")).select("*", word)
             .join(F.broadcast(bits), "word")
             .where(F.col("bits").bitwiseAND(mask) == mask).select("node", "size", "run"))
    return again, counts


def _spare(similarity: float) -> Column:
    """How many more runs a line of ``size`` words, of which ``count`` runs occur again,
    may have alone and still be alike another one; below 0, it is alike none."""
    alone = F.col("size") + (_run_length(similarity) - 1) - F.col("count")
    return _lacking(similarity) - alone


def likely_lines(distinct: DataFrame, similarity: float) -> DataFrame:
    """The lines of ``distinct`` that may have an alike one: no more of their runs
    occur in them alone than an alike line can lack.  Most lines have too many such
    runs and need no comparison."""
    again, _ = _repeated_runs(distinct, similarity)
    likely, _ = bounded(again.groupBy("node", "size").count()
                        .where(_spare(similarity) >= 0).select("node"))
    return distinct.join(likely, "node", "left_semi")


def line_keys(likely: DataFrame, similarity: float) -> DataFrame:
    """The keys of each line of ``likely`` that may have an alike one among them:
    ``node``, ``size`` and ``keys``.

    In the common order, runs that a line has alone come first.  They are among
    its first 3 n / 5 + 1 runs, but no other line has them, so only the rest are keys.
    """
    again, counts = _repeated_runs(likely, similarity)
    frequent = [r["short"] for r in counts.where(F.col("count") > FREQUENT)
                .orderBy(F.desc("count"), "short").limit(FREQUENT_RUNS).collect()]
    # The rest of the order only decides how many candidates there are, not which
    # alike lines are found: frequent runs go last, to the top 2^56 numbers.
    last = F.when(_short("run").isin(frequent), F.col("run").bitwiseAND(F.lit(2 ** 63 - 1))
                  .bitwiseOR(F.lit(127 << 56))).otherwise(F.col("run"))
    return (again.groupBy("node", "size").agg(F.collect_list(last).alias("runs"))
            .withColumn("count", F.size("runs")).where(_spare(similarity) >= 0)
            .select("node", "size", F.array_distinct(F.slice(
                F.sort_array("runs"), F.lit(1), _spare(similarity) + 1)).alias("keys")))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   similarity: float = SIMILARITY,
                   least_words: int = LEAST_WORDS) -> DataFrame:
    """Places of the lines to remove: (``doc``, ``version``, ``places``)."""
    lines = stored(_occurrences(docs, key, text, least_words))
    # A line too short for an edit, even with one word more, has only exact copies.
    distinct = _distinct_lines(lines).withColumn("size", _n_words(F.col("line"))).where(
        _edits(F.col("size") + 1, similarity) > 0)
    likely = stored(likely_lines(distinct, similarity))
    keys = stored(line_keys(likely, similarity).select("node", "size",
                                                       F.explode_outer("keys").alias("bucket")))

    letters = stored(likely.select("node", _word_letters(F.col("line")).alias("letters")))
    others = letters.toDF("pivot", "pivot_letters")
    allowed = _edits(F.greatest(F.length("letters"), F.length("pivot_letters")), similarity)
    distance = F.call_function("levenshtein", F.col("letters"), F.col("pivot_letters"), allowed)
    marks, _ = bounded(likely.select("node", F.col("size").alias("n"), *[
        _word_bits(F.col("line"), part).alias(f"bits{part}") for part in (0, 1)]))
    pivot_marks = marks.toDF("pivot", "pivot_n", "pivot_bits0", "pivot_bits1")
    changed = sum(F.bit_count(F.col(f"bits{i}").bitwiseXOR(F.col(f"pivot_bits{i}")))
                  for i in (0, 1))
    possible = changed <= 2 * _edits(F.greatest("n", "pivot_n"), similarity)

    def alike(pairs: DataFrame) -> DataFrame:
        # Most lines with a common key have too many other words to be alike.  Only
        # the rest are shuffled with their letters.
        pairs, _ = bounded(pairs.join(marks, "node").join(pivot_marks, "pivot").where(possible)
                           .select("node", "pivot"))
        pivots, _ = bounded(pairs.select("pivot").distinct())
        both = letters.join(pairs, "node").join(others.join(pivots, "pivot", "left_semi"), "pivot")
        return both.where(distance >= 0).select("node", "pivot")

    # Near copies share most of their keys, so the smallest ones in a few orders
    # join most of them.
    least = [F.min(F.xxhash64("bucket", F.lit(i))) for i in range(ORDERS)]
    few = keys.groupBy("node", "size").agg(F.array(*least).alias("least")).join(
        likely.select("node", (-F.col("copies")).alias("rank")), "node").select(
        "node", "rank", "size", F.explode("least").alias("bucket"))
    roots = alike_classes(few, lambda _: alike, similarity, every=keys)

    # Only lines with copies or alike lines take part from here on.
    copied = lines.groupBy("node").count().where("count > 1").select("node")
    groups, _ = bounded(copied.join(roots, "node", "full")
                        .select("node", F.coalesce("root", "node").alias("root")))
    places = materialize(lines.join(groups, "node").select("root", "doc", "version", "place"))
    at = F.struct("doc", "version", "place")
    firsts, _ = bounded(places.groupBy("root").agg(F.min(at).alias("first")))
    by_doc = materialize(places.join(firsts, "root").where(~at.eqNullSafe(F.col("first")))
                         .groupBy("doc", "version").agg(F.collect_set("place").alias("places")))
    # The number of places in all lists decides whether they may be broadcast
    # or are left to a shuffle.
    n_removed = by_doc.agg(F.sum(F.size("places"))).first()[0] or 0
    return F.broadcast(by_doc) if n_removed <= broadcast_row_limit(docs.sparkSession) else by_doc


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          removed: str = "n_removed", similarity: float = SIMILARITY,
                          least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text`` and their number in
    the new column ``removed``.

    The first occurrence is the one with the smallest key, then the smallest
    place.  Lines without words always stay, as do those of fewer than
    ``least_words``, which spares lines that recur by their nature, such as
    closing brackets in code.  A null text stays null.  Rows equal in key and
    text are one document and keep the same lines.
    """
    places = repeated_lines(docs, key, text, similarity, least_words)
    names = [fresh_name(docs, c) for c in ("doc", "version", "places")]
    places = places.toDF(*names)
    doc, version, at = (F.col(c) for c in names)
    joined = docs.join(places, F.col(key).eqNullSafe(doc) & (F.xxhash64(text) == version), "left")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(at, i)),
                        "\n")
    columns = [F.when(at.isNull(), F.col(c)).otherwise(kept).alias(c) if c == text else F.col(c)
               for c in docs.columns]
    count = F.when(at.isNull(), 0).otherwise(F.size(at)).cast("long")
    return joined.select(*columns, count.alias(removed))
