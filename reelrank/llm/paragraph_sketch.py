"""Text fingerprints as invertible Bloom lookup sketches of paragraph digests.

A sketch adds each paragraph's digest to one cell in each of three tables; a cell
holds how many digests it has, their exclusive or and that of their checksums. The
sketches of two versions subtract cell by cell: what both have cancels, and
peeling cells that hold a single digest recovers the paragraphs that differ. Sketches
fit the paragraphs of the texts they compare; a comparison that leaves digests behind is
made again with larger ones.

A cell is a row, and only cells in use exist. Documents are dealt to tasks once, and every sum over cells stays within
its document's task: the cells are added up, subtracted and peeled by aggregates without another shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import parts_for, saved, small_side, texts

TABLES = 3
SLOTS = 8  # cells of a fingerprint in each table
# Cells in each table of a comparing sketch for each digest; free, as empty cells are no rows.
ROOM = 32
PEELED = 4  # tables peeled one after the other, the first one twice
PART_BYTES = 6_000_000  # text of the documents that a task sketches together
#: Paragraphs end with a line and with a sentence, also one that ends in a quote or bracket. The rule
#: sees the neighbouring signs alone, so an edit moves no other end.
PARAGRAPH_END = r"""\n| (?<=[.!?…]["')\]»”’]? )|(?<=[。！？])"""


def paragraph_digests(text: str) -> Column:
    """The distinct 64-bit digests of a text's paragraphs; blank ones do not count."""
    parts = F.filter(F.split(text, PARAGRAPH_END), lambda p: F.trim(p) != "")
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def _place(digest: str, table: str) -> str:
    """SQL for a digest's cell in a table: more room only moves it on by further bits."""
    return f"(xxhash64({digest}, {table}) & (slots - 1))"


def _summed(cells: DataFrame, owner: list[str]) -> DataFrame:
    """One row for each cell in use."""
    return cells.groupBy(*owner, "sketch", "slots", "table", "place").agg(
        F.sum("n").alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor("check").alias("check")
    ).where("n <> 0 or digest <> 0 or check <> 0")


def cells_of(digests: DataFrame, owner: list[str]) -> DataFrame:
    """The cells of signed sketches: ``owner``, ``sketch``, ``slots``, ``table``, ``place``, ``n``, ``digest`` and ``check``.

    ``digests`` has the columns ``owner``, the number of a ``sketch``, its ``slots`` in each table (a power of two),
    ``digests`` and a ``sign``: 1 puts them in, -1 takes them out, so equal ones cancel. Sketch -1 is none: each of
    its numbers has a cell of its own, in order, which carries what is to be known of the owner.
    """
    each = digests.select(*owner, "sketch", "slots", F.col("sign").alias("n"), F.posexplode("digests").alias("position", "digest"))
    tabled = each.withColumn("table", F.explode(F.expr(f"if(sketch < 0, array(-2), sequence(0, {TABLES - 1}))")))
    place = F.expr(f"if(sketch < 0, cast(position as bigint), {_place('digest', 'table')})")
    return _summed(tabled.withColumns({"place": place, "check": F.expr("hash(digest)")}), owner)


def peel(cells: DataFrame, owner: list[str], peeled: str = "true") -> DataFrame:
    """``cells`` after peeling the sketches for which ``peeled`` holds.

    Recovered digests are counted by ``n`` of table -1; cells that could not be peeled stay. A digest has one cell in each
    table, so taking the tables in turn recovers it once.
    """
    for number in range(PEELED):
        table = number % TABLES
        others = [t for t in range(TABLES) if t != table]
        alone = f"{peeled} and table = {table} and abs(n) = 1 and hash(digest) = check and place = {_place('digest', 'table')}"
        taken = ", ".join(
            ["named_struct('table', -1, 'place', 0L, 'n', 1L, 'digest', 0L, 'check', 0)"]
            + [f"named_struct('table', {t}, 'place', {_place('digest', str(t))}, 'n', -n, 'digest', digest, 'check', check)" for t in others]
        )
        itself = "named_struct('table', table, 'place', place, 'n', n, 'digest', digest, 'check', check)"
        step = cells.select(*owner, "sketch", "slots", F.expr(f"inline(if({alone}, array({taken}), array({itself})))"))
        cells = _summed(step, owner)
    return cells


def fingerprint(cells: Column) -> Column:
    """A sketch in hexadecimal: the number of cells in use, then for each its number, count, digests and checksums.

    These take 2, 2, 4, 16 and 8 digits. ``cells`` is an array of (number, n, digest, check).
    """
    digits = lambda value, size: F.right(F.lpad(F.hex(value), 16, "0"), F.lit(size))
    text = lambda c: F.concat(digits(c["number"], 2), digits(c["n"], 4), digits(c["digest"], 16), digits(c["check"], 8))
    return F.lower(F.concat(digits(F.size(cells), 2), F.array_join(F.transform(F.array_sort(cells), text), "")))


def _ranges(docs: DataFrame, parts: int) -> DataFrame:
    """``part`` and ``first_id`` of about ``parts`` ranges of ``doc_id`` with about equally many rows."""
    ranged = docs.where("doc_id is not null").select("doc_id").repartitionByRange(parts, "doc_id")
    firsts = ranged.groupBy(F.spark_partition_id().alias("range")).agg(F.min("doc_id").alias("first_id")).select("first_id")
    firsts = firsts.distinct().withColumn("part", F.row_number().over(Window.orderBy("first_id")))
    return saved(firsts, "ranges")


def _part(firsts: list[int]) -> Column:
    """Number of the range that holds ``doc_id``: among every so many first, then between two of these."""
    step = math.isqrt(len(firsts)) + 1
    known = lambda ids: f"array({', '.join(f'{i}L' for i in ids)})" if ids else "array(0L)"
    coarse = f"greatest(size(filter({known(firsts[::step])}, x -> x <= doc_id)) - 1, 0) * {step}"
    return F.expr(f"{coarse} + size(filter(slice({known(firsts)}, {coarse} + 1, {step}), x -> x <= doc_id))")


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, that of the next row by ``doc_id`` and text; the first follows the last.

    Rows are dealt to tasks by ``part``, a range of ``doc_id``, in which ``row`` numbers them.
    """
    rows = texts(docs)
    volume = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = parts_for(docs.sparkSession, volume, PART_BYTES)
    ranges = _ranges(docs, parts)
    firsts = [r.first_id for r in ranges.orderBy("first_id").select("first_id").toLocalIterator()]
    order = Window.partitionBy("part").orderBy("doc_id", "text")
    dealt = rows.withColumn("part", _part(firsts)).repartition(parts, "part")
    ahead = dealt.withColumns({"next_text": F.lead("text").over(order), "row": F.row_number().over(order)})
    # The last row of a range is followed by the first of the next one.
    opening = rows.join(small_side(ranges), rows["doc_id"] == ranges["first_id"]).groupBy("part").agg(F.min("text").alias("opening"))
    opening = opening.withColumn("part", F.when(F.col("part") == 1, len(firsts)).otherwise(F.col("part") - 1))
    return ahead.join(small_side(saved(opening, "openings")), "part", "left").select(
        "part", "row", "doc_id", "text", F.when(F.col("doc_id").isNotNull(), F.coalesce("next_text", "opening")).alias("next_text")
    )


def _compared(rows: DataFrame, room: int) -> DataFrame:
    """Sketch and compare the texts of :func:`with_next_text`; ``left`` counts cells that could not be peeled."""
    half = "(length(text) div 2)"
    edited = F.expr(f"concat(left(text, length(text) - {half}), left(coalesce(next_text, ''), {half}))")
    versions = rows.withColumn("edited", edited).select(
        "part", "row", "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("sha"),
        paragraph_digests("text").alias("own"),
        paragraph_digests("edited").alias("other"),
        paragraph_digests(F.coalesce("next_text", F.lit(""))).alias("following"),
    )
    owner = ["part", "row"]
    totals = {2: "size(own) + size(other)", 3: "size(own) + size(following)"}
    fitting = lambda total: f"shiftleft(1L, cast(ceil(log2({room} * ({total} + 1))) as int))"
    side = lambda sketch, sign, slots, digests: f"named_struct('sketch', {sketch}, 'sign', {sign}L, 'slots', {slots}, 'digests', {digests})"
    sha = ", ".join(f"cast(conv(substr(sha, {at}, 16), 16, -10) as bigint)" for at in (1, 17, 33, 49))
    known = f"array(doc_id, n_chars, bigint({totals[2]}), bigint({totals[3]}), {sha})"
    sides = [
        side(-1, 1, "1L", known),
        side(0, 1, f"{SLOTS}L", "own"),
        side(1, 1, f"{SLOTS}L", "other"),
        *(side(sketch, sign, fitting(totals[sketch]), digests)
          for sketch, pair in ((2, ("own", "other")), (3, ("own", "following"))) for sign, digests in zip((1, -1), pair)),
    ]
    signed = versions.select(*owner, F.expr(f"inline(array({', '.join(sides)}))"))
    cells = peel(cells_of(signed, owner), owner, "sketch >= 2")
    value = lambda place: F.max(F.when((F.col("sketch") == -1) & (F.col("place") == place), F.col("digest")))
    found = lambda sketch: F.sum(F.when((F.col("sketch") == sketch) & (F.col("table") == -1), F.col("n")).otherwise(0))
    own_cells = lambda sketch: F.collect_list(
        F.when(F.col("sketch") == sketch, F.struct((F.col("table") * SLOTS + F.col("place")).alias("number"), "n", "digest", "check"))
    )
    alike = lambda sketch: F.when(value(sketch) == 0, 1.0).otherwise(1 - found(sketch) / value(sketch))
    return cells.groupBy(*owner).agg(
        value(0).alias("doc_id"),
        value(1).alias("n_chars"),
        F.lower(F.concat(*(F.lpad(F.hex(value(place)), 16, "0") for place in range(4, 8)))).alias("edited_sha256"),
        fingerprint(own_cells(0)).alias("fingerprint"),
        fingerprint(own_cells(1)).alias("edited_fingerprint"),
        alike(2).alias("near_edited"),
        alike(3).alias("near_next"),
        F.count_if((F.col("sketch") >= 2) & (F.col("table") >= 0)).alias("left"),
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version, and how alike the sketches find them.

    The edited text has its last half replaced by as many characters from the start of the next document by
    ``doc_id``. Columns: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``, the share of the digests of two texts that both have: 1 for equal texts, also
    for two empty ones. Null texts are empty ones. Rows with the same ``doc_id`` follow each
    other by their texts; rows without one have no next document.
    """
    rows, room = with_next_text(docs), ROOM
    found = saved(_compared(rows, room), "compared-texts")
    done = found.where("left = 0")
    while not (failed := found.where("left > 0")).isEmpty():
        room *= ROOM
        again = rows.join(small_side(failed.select("part", "row")), ["part", "row"], "left_semi")
        found = saved(_compared(again, room), "compared-texts")
        done = done.union(found.where("left = 0"))
    return done.drop("part", "row", "left")
