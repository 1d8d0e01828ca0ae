"""Removing lines that are the same as, or nearly the same as, an earlier line.

An exact set-similarity join on the five-word shingles of lines.  Shingles are
put in one order for all lines, so that two lines of enough similarity share one
within a short prefix.  The order is that of their hashes, which needs no
counting.  Where a shingle is in the prefix of very many lines, these lines are
compared by their rarest shingles instead, counted among such lines alone.

Most partners are ruled out before their sets are compared: by their sizes, and
by sketches, which differ in no more bits than the sets differ in shingles.

Equal lines are settled first, so the join meets each text of a line once, and
it asks only whether an earlier partner exists, so it never lists pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ruletag.llm.expressions import bound
from ruletag.llm.scratch import saved

#: A shingle in the prefixes of more lines than this isn't used to find partners, if others can be.
CROWD = 1000
#: Signs of white space other than single spaces between words.
UNEVEN = ("\t", "\x0b", "\f", "\r", "  ", " \n", "\n ")

PLACE = ("doc_id", "mark", "line_no")


def mark() -> Column:
    """Tells texts under one doc_id apart."""
    return F.xxhash64("text")


def tidy(text: Column) -> Column:
    """A text in lower case whose lines have single spaces between words and none around them."""
    uneven = reduce(Column.__or__, (F.contains(text, F.lit(sign)) for sign in UNEVEN))
    single = F.regexp_replace(F.regexp_replace(text, r"[\x20\t\x0B-\r]+", " "), " ?\n ?", "\n")
    return F.lower(F.trim(F.when(uneven, single).otherwise(text)))


def shingles(line: Column) -> Column:
    """Hashes of the five-word shingles of a tidy line; a shorter line is one shingle."""

    def five(words: Column) -> Column:
        starts = F.slice(words, 1, F.greatest(F.size(words) - 4, F.lit(1)))
        return F.transform(starts, lambda word, i: F.xxhash64(word, *[F.get(words, i + step) for step in range(1, 5)]))

    return bound(F.split(line, " "), five)


def sketch(tokens: Column) -> Column:
    """Tells for each of 64 parts of all shingles whether their number in the set is odd."""
    part = lambda token: F.call_function("shiftleft", F.lit(1).cast("long"), token.bitwiseAND(F.lit(63)).cast("int"))
    return F.aggregate(tokens, F.lit(0).cast("long"), lambda odd, token: odd.bitwiseXOR(part(token)))


def with_tokens(lines: DataFrame) -> DataFrame:
    """Lines with their distinct shingles in order, in place of their text.

    To list the shingles, use the outer form of explode: for the other one, Spark
    filters out empty lists first, and makes all shingles again for that.
    """
    return lines.withColumn("tokens", F.sort_array(F.array_distinct(shingles(F.col("line"))))).drop("line")


def sketched(lines: DataFrame) -> DataFrame:
    """same, number of shingles, sketch and shingles of each line."""
    tokens = with_tokens(lines.select("same", "line"))
    return tokens.select("same", F.size("tokens").alias("n"), sketch(F.col("tokens")).alias("sketch"), "tokens")


def fine_sketch(tokens: Column) -> Column:
    """Four sketches, each of a quarter of all shingles."""
    quarter = lambda i: F.filter(tokens, lambda token: F.shiftright(token, 6).bitwiseAND(F.lit(3)) == i)
    return F.array(*[sketch(quarter(i)) for i in range(4)])


def prefix_length(similarity: float) -> Column:
    """How many shingles of a line, first in any order, hold one of each line of enough similarity."""
    return (F.col("n") - F.ceil(F.col("n") * similarity - 1e-9) + 1).cast("int")


def prefixes(lines: DataFrame, similarity: float) -> DataFrame:
    """The first shingles of each line by their hashes."""
    first = F.slice("tokens", F.lit(1), prefix_length(similarity)).alias("first")
    return sketched(lines).select("same", "n", "sketch", first).select("same", "n", "sketch", F.explode_outer("first").alias("token"))


def rare_prefixes(lines: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of each line."""
    tokens = sketched(lines).select("same", "n", "sketch", F.explode_outer("tokens").alias("token"))
    counted = tokens.join(tokens.groupBy("token").agg(F.count("*").alias("lines")), "token")
    at = F.row_number().over(Window.partitionBy("same").orderBy("lines", "token"))
    return counted.withColumn("at", at).where(F.col("at") <= prefix_length(similarity)).select("same", "n", "sketch", "token")


def held(prefixes: DataFrame) -> DataFrame:
    """Shingles that several lines have in their prefixes, with the number of these lines."""
    token = Window.partitionBy("token")
    counted = prefixes.select("*", F.count("*").over(token).alias("lines"), F.bit_xor("same").over(token).alias("holders"))
    return counted.where("lines > 1")


def questions(held: DataFrame) -> DataFrame:
    """Shingles that stand in the same lines ask the same question; one of them is enough."""
    return held.groupBy("same", "n", "sketch", "holders").agg(F.min("token").alias("token")).drop("holders")


def may_match(similarity: float) -> Column:
    """Rows ``one`` and ``other`` share a token, and their sizes and sketches allow for enough others."""
    apart = F.bit_count(F.col("one.sketch").bitwiseXOR(F.col("other.sketch")))
    return (
        (F.col("one.token") == F.col("other.token"))
        & (F.least("one.n", "other.n") >= F.greatest("one.n", "other.n") * similarity - 1e-9)
        & (apart <= F.col("one.n") + F.col("other.n") - 2 * needed(similarity))
    )


def needed(similarity: float) -> Column:
    """How many shingles two lines must share."""
    return F.ceil((F.col("one.n") + F.col("other.n")) * (similarity / (1 + similarity)) - 1e-9)


def later_matches(lines: DataFrame, similarity: float) -> DataFrame:
    """Places of those lines that have an earlier line of at least ``similarity``; ``same`` names a line."""
    found = saved(held(prefixes(lines, similarity)))
    crowded = lines.join(found.where(F.col("lines") > CROWD).select("same").distinct(), "same", "left_semi")
    asked = questions(found.where(F.col("lines") <= CROWD)).unionByName(questions(held(rare_prefixes(crowded, similarity))))
    narrow = saved(asked)
    others = may_match(similarity) & (F.col("one.same") != F.col("other.same"))
    partnered = saved(narrow.alias("one").join(narrow.alias("other"), others, "left_semi"))
    whole = lines.join(partnered.select("same").distinct(), "same", "left_semi")
    sets = with_tokens(whole.select("same", F.struct(*PLACE).alias("place"), "line")).withColumn("fine", fine_sketch(F.col("tokens")))
    rows = saved(partnered.join(sets, "same"))
    apart = sum(F.bit_count(F.get("one.fine", F.lit(i)).bitwiseXOR(F.get("other.fine", F.lit(i)))) for i in range(4))
    close = apart <= F.col("one.n") + F.col("other.n") - 2 * needed(similarity)
    shared = F.size(F.array_intersect("one.tokens", "other.tokens")) >= needed(similarity)
    earlier = may_match(similarity) & (F.col("other.place") < F.col("one.place")) & close & shared
    return rows.alias("one").join(rows.alias("other"), earlier, "left_semi").select("place.*").distinct()


def remove_repeated_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Documents without the lines that an earlier line matches, in order of doc_id and line number.

    Lines match if the Jaccard similarity of their sets of five-word shingles
    is at least ``similarity``, whether or not the earlier line stays itself.
    Case and white space around words don't matter; lines without words stay.
    All columns stay; n_lines and n_removed are added (columns of those names
    are replaced).  A null text stays null.  Rows without doc_id come first in
    order.  Rows that repeat a doc_id and its text count as one document, and
    all lose the same lines.
    """
    base = documents.drop("n_lines", "n_removed")
    lines = F.posexplode(F.split(tidy(F.col("text")), "\n")).alias("line_no", "line")
    worded = base.select("doc_id", mark().alias("mark"), lines).where("line <> ''").withColumn("same", F.xxhash64("line"))
    in_order = Window.partitionBy("same").orderBy(*PLACE)
    repeats = F.struct(*PLACE) > F.first(F.struct(*PLACE)).over(in_order)
    line = F.when(F.row_number().over(in_order) == 1, F.col("line"))
    known = saved(worded.select(*PLACE, "same", repeats.alias("repeats"), line.alias("line")))
    near = saved(later_matches(known.where("line is not null").drop("repeats"), similarity))
    gone = known.where("repeats").select(*PLACE).unionByName(near).groupBy("doc_id", "mark").agg(F.collect_set("line_no").alias("gone"))

    def without(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    gone = gone.select(F.col("doc_id").alias("_doc"), F.col("mark").alias("_mark"), F.col("gone").alias("_gone"))
    joined = base.join(gone, F.col("doc_id").eqNullSafe(F.col("_doc")) & (mark() == F.col("_mark")), "left")
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(bound(F.split("text", "\n"), without))
    return joined.select(
        *[text.alias(c) if c == "text" else F.col(c) for c in base.columns],
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")).cast("long").alias("n_removed"),
    )
