"""Removing runs of lines that repeat, with a suffix array over line numbers.

Every line with text starts a suffix: the lines from there to the end of its
document. Suffixes are ranked by their first line, then by prefix doubling: the
rank by 2k lines follows from the pair of ranks by k lines at a line and k lines
later. A suffix that shares its rank with no other is settled and drops out.
Doubling ends when all are settled.

The stored ranks then give the intervals of suffixes with a longest common
prefix, from the longest prefixes to the shortest. Each interval keeps its first
suffix of every interval inside it, so that all of them together hold at most
two rows a suffix. A suffix that isn't the first of its interval starts a later
copy, which is as long as the interval's common prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlot.operators.indexing import contiguous_index, number_rows
from motorlot.session import materialize

# Lines in the shortest run that counts as repeated.
MIN_LINES = 2
# UTF-8 bytes in the shortest run that counts, so that code such as "}" and "end" stays.
MIN_BYTES = 16
# Words in a line that counts as repeated by itself.
PASSAGE_WORDS = 50
# All white space of Unicode, such as the carriage return before a line feed.
_BLANKS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
# Ranks that one task sorts.
_RANKS_A_TASK = 100_000


def _filled_lines(text: str) -> Column:
    """The lines with text, without white space around them, as an array of (line, content)."""
    lines = F.transform(F.split(text, "\n"), lambda t, k: F.struct(k.alias("line"), F.btrim(t, F.lit(_BLANKS)).alias("content")))
    return F.filter(lines, lambda x: x.content != "")


def _rank(suffixes: DataFrame, keys: list[str], most: int) -> DataFrame:
    """Suffixes (row, pos) that share their ``keys`` with others, with ``rank``, their group's place in sorted order.

    There are ``most`` suffixes or fewer.
    """
    shared = suffixes.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    tasks = min(int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + most // _RANKS_A_TASK)
    ranks = contiguous_index(shared, keys, "rank_new", num_partitions=tasks, data_type="long")
    return materialize(suffixes.join(ranks, keys).select("row", "pos", "passage", F.col("rank_new").alias("rank")), "suffixes")


def rank_suffixes(lines: DataFrame) -> list[DataFrame]:
    """Ranks of the suffixes by their first 1, 2, 4 ... lines, each without the suffixes that are settled.

    ``lines`` has row, pos (from 0 in each row), id (equal for equal lines) and passage.
    """
    level, levels = _rank(lines, ["id"], lines.count()), []
    while most := level.count():
        later = level.select("row", (F.col("pos") - (1 << len(levels))).alias("pos"), F.col("rank").alias("rank_after"))
        levels.append(level)
        level = _rank(level.join(later, ["row", "pos"]), ["rank", "rank_after"], most)
    return levels


def later_copies(levels: list[DataFrame], min_lines: int) -> DataFrame | None:
    """Row, pos and length of the longest run at each suffix that an earlier suffix starts with too.

    ``levels`` comes from ``rank_suffixes``. Runs under ``min_lines`` count only if
    they start with a passage. Runs inside the one that starts a line before are left out.
    """
    place, found = F.struct("row", "pos"), None
    for k in reversed(range(len(levels))):
        # Suffixes outside all longer intervals, but for the first ones of these.
        fresh = levels[k] if (2 << k) > min_lines else levels[k].where("passage")
        if found is not None:
            fresh = fresh.join(found.where(place != F.col("first")), ["row", "pos"], "left_anti")
        none = F.struct(F.lit(-1).cast("long").alias("row"), F.lit(-1).alias("pos"))
        members = fresh.select("row", "pos", "passage", none.alias("first"), F.lit(0).alias("length"), "rank")
        if found is not None:
            # Members of an interval that agree in 2^k more lines form an interval inside it.
            after = levels[k].select("row", F.col("pos").alias("next"), "rank")
            inside = found.withColumn("next", F.col("pos") + F.col("length")).join(after, ["row", "next"], "left")
            members = members.union(inside.select(members.columns))
        members = materialize(members, "members")
        keys = ["first", "length", "rank"]
        inner = members.where("rank is not null").groupBy(*keys).agg(F.min(place).alias("head"), F.count("*").alias("n")).where("n > 1")
        # Stored, so that the join reads plain shuffles, whose large partitions Spark can split.
        inner = materialize(inner.drop("n"), "inner")
        stays = F.when(F.col("head").isNull() | (F.col("head") == place), F.struct("first", "length"))
        moves = F.when(F.col("head").isNotNull(), F.struct(F.col("head").alias("first"), (F.col("length") + (1 << k)).alias("length")))
        dealt = members.join(inner, keys, "left").select("row", "pos", "passage", F.explode(F.array(stays, moves)).alias("node"))
        found = materialize(dealt.where("node.length > 0").select("row", "pos", "passage", "node.*"), "intervals")
    if found is None:
        return None
    runs = found.where((place != F.col("first")) & (F.col("passage") | (F.col("length") >= min_lines))).select("row", "pos", "length")
    return runs.join(runs.select("row", F.col("pos") + 1, F.col("length") - 1).toDF(*runs.columns), runs.columns, "left_anti")


def repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Later copies of repeated runs: ``row`` and ``runs``, an array of (pos, length) over the row's lines with text.

    ``docs`` has ``row``, a number per row that follows its order, and text.
    Lines are compared without white space around them; lines without text are
    passed over.
    """
    lines = docs.select("row", F.posexplode(_filled_lines("text")).alias("pos", "line")).select("row", "pos", "line.content")
    passage = (F.length("content") > PASSAGE_WORDS) & (F.regexp_count("content", F.lit(r"\S+")) >= PASSAGE_WORDS)
    lines = materialize(lines.select("row", "pos", F.xxhash64("content").alias("id"), passage.alias("passage")), "lines")
    runs = later_copies(rank_suffixes(lines), min_lines)
    if runs is None:
        runs = lines.limit(0).select("row", "pos", F.lit(0).alias("length"))
    return runs.groupBy("row").agg(F.collect_list(F.struct("pos", "length")).alias("runs"))


def remove_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``docs`` without later copies of line runs and passages, with ``n_lines`` and ``n_removed``.

    A run counts if it has at least ``min_lines`` lines with text and ``min_bytes``
    bytes in them; a line of ``PASSAGE_WORDS`` words counts by itself. The first
    copy is the one that comes first in ``docs``. Copies inside one document count.
    Documents keep their row even if all their lines go. A null text stays null
    with no lines; repeated rows are copies like others. Columns of ``docs`` named
    like a result are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    numbered = number_rows(docs.select(F.struct(*docs.columns).alias("doc")))
    runs = repeated_runs(numbered.select("row", "doc.text"), min_lines)
    joined = numbered.join(runs.hint("shuffle_hash"), "row", "left").withColumn("lines", F.split("doc.text", "\n"))
    filled = F.when(F.col("runs").isNotNull(), _filled_lines("doc.text"))
    # The outer array binds the lines once, not once a run.
    copies = F.transform(F.array(filled), lambda own: F.transform("runs", lambda r: F.slice(own, r.pos + 1, r.length)))
    joined = joined.withColumn("copies", F.get(copies, F.lit(0)))
    long = F.filter("copies", lambda run: F.octet_length(F.array_join(run.content, "")) >= min_bytes)
    joined = joined.withColumn("removed", F.array_distinct(F.flatten(F.transform(long, lambda run: run.line))))
    # The hashed difference of line numbers keeps this linear in a text's lines.
    kept = F.expr("array_except(sequence(0, size(lines) - 1), removed)")
    text = F.when(F.coalesce(F.size("removed"), F.lit(0)) < 1, F.col("doc.text")).otherwise(F.array_join(F.transform(kept, lambda k: F.get("lines", k)), "\n"))
    return joined.select(
        *(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns),
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
        F.greatest(F.coalesce(F.size("removed"), F.lit(0)), F.lit(0)).alias("n_removed"),
    )
