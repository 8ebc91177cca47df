"""Remove lines that repeat, exactly or nearly, across and within documents.

Method: each line gets a SimHash of its different words, 64 bits of which near lines differ in few. The
bits are cut into six blocks, and lines that agree in any two of them are candidates. By the pigeonhole
principle that brings lines together that differ in up to four bits, and most of those that differ in
some more. What is close enough is verified by edit similarity in characters. Linked lines form groups,
and of each group only the first occurrence stays.

Everything is DataFrame expressions. Equal lines are one node. Candidates are compared in two steps. First
each line meets its neighbours in three orders of SimHash and length, which joins most near copies of one
line in a chain. Then all candidates that are not in one group yet are compared, so no link between groups is lost.

One changed word turns more bits of a short line than of a long one, so near copies of long lines are
found more surely.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window, functions as F

from mobility_lake.llm.components import connected_groups
from mobility_lake.llm.tables import partitions, stored

MIN_WORDS = 5
SIMILARITY = 0.9
NEAR_BITS = 12

_BLOCKS = [((1 << 11) - 1) << at for at in (0, 11, 22, 33)] + [((1 << 10) - 1) << at for at in (44, 54)]
_PAIRS = [one | two for one, two in combinations(_BLOCKS, 2)]
_APART = [_BLOCKS[i] | _BLOCKS[i + 1] for i in (0, 2, 4)]  # each block once
_TWO = 1 << 32 | 1  # the lowest bit of each half of a long

# Scripts that put no spaces between words: each character counts as a word. All of them lie past U+0E00,
# which is quicker to test than a script.
_UNSPACED = r"([\x{E00}-\x{10FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]])"


def _normal(line: Column) -> Column:
    """Lower case, without space at the ends."""
    return F.lower(F.trim(line))


def _lines(docs: DataFrame) -> DataFrame:
    """(row_key, doc_id, line_no, line) of every line, as normalised."""
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", F.lower("text").alias("text"))  # once a text, not once a line
    # The outer form, as the inner one splits each text twice: once to see whether it has lines.
    lines = keyed.select("row_key", "doc_id", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line"))
    return lines.select("row_key", "doc_id", "line_no", F.trim("line").alias("line"))


def _words(line: str) -> Column:
    """The words of a line. Splitting at one character is several times faster than at a pattern."""
    spaced = F.when(F.octet_length(line) > F.length(line), F.regexp_replace(line, _UNSPACED, "$1 ")).otherwise(F.col(line))
    for space in "\t\x0b\f\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def _long(bits: int) -> Column:
    """64 bits as a signed number."""
    return F.lit(bits - (bits >> 63 << 64))


def _signatures(docs: DataFrame) -> DataFrame:
    """(node, chars, bits) of each different line that is searched for near ones: bit i is set in most of its words' hashes.

    A word counts once a line, so that the bars of a table row don't outweigh what stands between them.
    """
    lines = _lines(docs).select(F.xxhash64("line").alias("node"), F.length("line").alias("chars"), _words("line").alias("words"))
    lines = lines.select("node", "chars", F.when(F.size("words") >= MIN_WORDS, F.array_distinct("words")).alias("words"))
    words = lines.select("node", "chars", F.explode_outer("words").alias("word")).where("word is not null").select("node", "chars", F.xxhash64("word").alias("word"))
    # One sum counts two bits, 32 places apart.
    sums = [F.sum(F.shiftrightunsigned("word", i).bitwiseAND(F.lit(_TWO))).alias(f"sum{i}") for i in range(32)]
    counted = words.groupBy("node", "chars").agg(F.count("*").alias("n"), *sums)
    # Of each count c this sets bit 30 where 2c > n.
    counted = counted.withColumn("room", (F.lit((1 << 30) - 1) - F.col("n")) * F.lit(_TWO))
    bits = [F.shiftleft(F.shiftrightunsigned(2 * F.col(f"sum{i}") + F.col("room"), 30).bitwiseAND(F.lit(_TWO)), i) for i in range(32)]
    return counted.select("node", "chars", reduce(Column.bitwiseOR, bits).alias("bits"))


def _keyed(signatures: DataFrame, pairs: list[int]) -> DataFrame:
    """``signatures`` once per pair of blocks, with a ``key`` that lines share which agree in both."""
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(_long(mask))) for i, mask in enumerate(pairs)))
    return signatures.withColumn("key", F.explode(keys))


def _may_link(one: str, two: str) -> str:
    """Whether two lines are near enough in SimHash, and in length, to be read and compared."""
    longest = f"greatest(chars{one}, chars{two})"
    return f"bit_count(bits{one} ^ bits{two}) <= {NEAR_BITS} and abs(chars{one} - chars{two}) <= {longest} * {1 - SIMILARITY:.6f}D + 1e-9"


def _neighbours(signatures: DataFrame) -> DataFrame:
    """Pairs (a, b) of lines that may link and stand next to each other in one of three pairs of blocks."""
    order = Window.partitionBy("key").orderBy("bits", "chars", "node")
    near = _keyed(signatures, _APART).select("node", "chars", "bits", *(F.lag(c).over(order).alias(f"{c}_before") for c in ("node", "chars", "bits")))
    return near.where(_may_link("", "_before")).select(F.least("node", "node_before").alias("a"), F.greatest("node", "node_before").alias("b"))


def _unlinked(signatures: DataFrame, labels: DataFrame) -> DataFrame:
    """All pairs (a, b) of lines that share a pair of blocks, may link, and are in different groups so far."""
    rows = signatures.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    rows = _keyed(rows, _PAIRS)
    one, two = (rows.select("key", *(F.col(c).alias(f"{c}_{end}") for c in ("node", "chars", "bits", "label"))) for end in "ab")
    pairs = one.join(two, "key").where(f"node_a < node_b and label_a <> label_b and {_may_link('_a', '_b')}")
    return pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs (a, b) of lines whose edit similarity, counted in characters, is high enough."""
    one = texts.select(F.col("node").alias("a"), F.col("line").alias("line_a"))
    two = texts.select(F.col("node").alias("b"), F.col("line").alias("line_b"))
    longest = F.greatest(F.length("line_a"), F.length("line_b"))
    room = F.floor(longest * (1 - SIMILARITY) + 1e-9).cast("int")
    joined = pairs.join(one, "a").join(two, "b").withColumn("room", room)
    joined = joined.where("abs(length(line_a) - length(line_b)) <= room")
    # Few bytes, but much work: without this, adaptive execution would leave it all to one or two tasks.
    joined = joined.repartition(partitions(pairs), "a", "b")
    # Most near copies have the same number of words. Then the edits of all words together are an upper bound,
    # which shows at a fraction of the cost that they are close.
    by_word = "aggregate(zip_with(split(line_a, ' '), split(line_b, ' '), (x, y) -> if(x = y, 0, levenshtein(x, y))), 0, (s, d) -> s + d) <= room"
    near = f"case when {by_word} then true else levenshtein(line_a, line_b, room) >= 0 end"
    # As a plain filter the comparison would be moved to before the repartitioning.
    return joined.select("a", "b", F.explode_outer(F.array(F.expr(near))).alias("near")).where("near").select("a", "b")


def _read(pairs: DataFrame, docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Those ``pairs`` that hold when their lines are read and compared."""
    pairs = stored(pairs.distinct(), "line-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = lines.join(wanted, "node").groupBy("node").agg(F.min(F.struct("row_key", "line_no")).alias("place"))
    wanted = wanted.select("node", F.col("place.row_key").alias("in_row"), F.col("place.line_no").alias("at_line"))
    texts = docs.withColumn("row_key", F.xxhash64("doc_id", "text")).join(wanted, F.col("row_key") == F.col("in_row"))
    texts = texts.select("node", _normal(F.element_at(F.split("text", "\n"), F.col("at_line") + 1)).alias("line")).dropDuplicates(["node"])
    return stored(_verified(pairs, stored(texts, "line-texts")), "line-links")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(row_key, doc_id, line_no) of every line that repeats an earlier one, exactly or nearly.

    Earlier means a smaller doc_id (null last), then the row and the place in the text. Empty
    lines are never removed. Lines of under ``MIN_WORDS`` words are compared for equality only.
    """
    docs = docs.select("doc_id", "text")
    lines = stored(_lines(docs).where("line <> ''").select("row_key", "doc_id", "line_no", F.xxhash64("line").alias("node")), "lines")
    signatures = stored(_signatures(docs), "line-signatures")
    labels = connected_groups(_read(_neighbours(signatures), docs, lines))
    links = _read(_unlinked(signatures, labels), docs, lines).union(labels.select(F.col("label").alias("a"), F.col("node").alias("b")))

    grouped = lines.join(connected_groups(links).withColumnRenamed("label", "linked"), "node", "left")
    grouped = grouped.withColumn("label", F.coalesce("linked", "node"))
    spot = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_key", "line_no")
    groups = grouped.groupBy("label").agg(F.min(spot).alias("first"), F.count("*").alias("lines"))
    again = grouped.join(groups.where("lines > 1"), "label").where(spot != F.col("first"))
    return again.select("row_key", "doc_id", "line_no")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and counts of lines.

    Adds ``line_dedup_lines`` and ``line_dedup_removed``. All rows stay, also those that lose all
    their lines; a null text stays null. Of rows equal in doc_id and text the first occurrence of
    each line stays in all of them, as they can't be told apart. Other columns pass through.
    """
    removed = repeated_lines(docs).groupBy("row_key").agg(F.collect_set("line_no").alias("line_dedup_out"))
    rows = docs.withColumn("line_dedup_key", F.xxhash64("doc_id", "text"))
    rows = rows.join(removed.withColumnRenamed("row_key", "line_dedup_row"), F.col("line_dedup_key") == F.col("line_dedup_row"), "left")
    # A column of its own: as a plain expression the text would be split again for each of its lines.
    rows = rows.withColumn("line_dedup_all", F.split("text", "\n"))
    places = F.array_except(F.sequence(F.lit(0), F.size("line_dedup_all") - 1), F.col("line_dedup_out"))
    kept = F.array_join(F.transform(places, lambda i: F.get("line_dedup_all", i)), "\n")
    columns = [F.when(F.col("line_dedup_out").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return rows.select(
        *columns,
        F.when(F.col("text").isNull(), 0).otherwise(F.size("line_dedup_all")).cast("long").alias("line_dedup_lines"),
        F.coalesce(F.size("line_dedup_out"), F.lit(0)).cast("long").alias("line_dedup_removed"),
    )
