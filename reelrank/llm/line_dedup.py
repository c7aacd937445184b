"""Repeated and nearly repeated lines by a segment-partition edit join.

A line is cut into one segment more than the edits allowed; any line within
that many edits holds one of the segments unchanged, at a place that the two lengths
bound. So the segments of every distinct line are indexed by length and number, the
substrings of every line that could match one are looked up by an equality join,
and the pairs found are verified by a banded bit-parallel edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .tables import saved, small_side

MAX_EDITS = 2
# Where lines are dropped, shorter ones may repeat: they are headings, list marks and brackets.
LEAST_CHARS = 10
# Where lines are dropped, they are so from this length on if a few edits apart: then they say the same.
NEAR_CHARS = 40


def edit_distance_within(a: str, b: str, most: int) -> str:
    """SQL: whether two arrays of characters are at most ``most`` (up to 15) edits apart.

    Bit-parallel: a number holds, for a diagonal band of 2 * ``most`` + 1 cells of the distance
    table, where the distance grows or falls from one row to the next. Each character of ``b``
    moves the band one column on and one row down. ``low`` is the distance at its last row.
    """
    if not 0 <= most <= 15:
        raise ValueError("the band of up to 15 edits fits the numbers used")
    width = 2 * most + 1
    full = (1 << width) - 1
    # Bit r of the band at column x is row x - most + r; its character has index one less.
    equal = " | ".join(f"if(get({a}, x - {most + 1 - r}) = get({b}, x - 1), {1 << r}L, 0L)" for r in range(width))
    stepped = f"""
        transform(array(named_struct('eq', {equal}, 's', s)), t -> named_struct('s', t.s,
            'd', (((((t.eq & t.s.up) + t.s.up) ^ t.s.up) | t.eq | t.s.down) & {full}L)))[0]"""
    moved = f"""
        transform(array({stepped}), t -> named_struct('d', t.d, 'low', t.s.low,
            'right', (t.s.down | ~(t.d | t.s.up)) & {full}L, 'left', t.d & t.s.up))[0]"""
    column = f"""
        transform(array({moved}), t -> named_struct(
            'up', (t.left | ~(shiftright(t.d, 1) | t.right)) & {full}L,
            'down', shiftright(t.d, 1) & t.right,
            'low', t.low + if((t.d & {1 << (width - 1)}L) = 0, 1, 0)))[0]"""
    # The result is at least ``low`` less the band's width: far apart lines are given up early.
    column = f"if(s.low > {3 * most}, s, {column})"
    start = f"named_struct('up', {full ^ ((1 << most) - 1)}L, 'down', 0L, 'low', {most})"
    # From the band's last row back up to the last character of ``a``.
    rows = f"({(1 << (width - 1)) - 1}L & ~(shiftleft(1L, size({a}) - size({b}) + {most}) - 1))"
    distance = f"s.low - bit_count(s.up & {rows}) + bit_count(s.down & {rows})"
    return (
        f"abs(size({a}) - size({b})) <= {most} and aggregate("
        f"if(size({b}) > 0, sequence(1, size({b})), array()), {start}, (s, x) -> {column}, s -> {distance}) <= {most}"
    )


def _lines(docs: DataFrame, least_chars: int) -> DataFrame:
    rows = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    filled = (F.length("line") >= least_chars) & F.col("line").rlike(r"\S")
    return rows.withColumn("line", F.trim("line")).where(filled).withColumn("line_id", F.xxhash64("line"))


def _segment(length: str, number: int, parts: int) -> tuple[str, str]:
    """SQL for the start (from 1) and size of a line's segment; the last ones take what is over."""
    size = f"({length} + {number}) div {parts}"
    before = " + ".join(f"({length} + {i}) div {parts}" for i in range(number)) or "0"
    return f"{before} + 1", size


def _moves(most: int, shorter: int) -> list[tuple[int, int]]:
    """Segment numbers and how far their copies may have moved in a line that is longer by ``shorter``.

    A line at most ``most`` edits away keeps some segment whose place moved by no more than the edits
    before it and, from the other end, by no more than the edits after it.
    """
    reach = lambda number: range(max(-number, shorter - most + number), min(number, shorter + most - number) + 1)
    return [(number, move) for number in range(most + 1) for move in reach(number)]


def _signatures(most: int, probe: bool) -> Column:
    """Hashes of the segments of a line, or of the substrings that can equal one of a line no longer than it."""
    found = []
    for shorter in range(most + 1 if probe else 1):
        length = f"(chars - {shorter})"
        for number, move in _moves(most, shorter) if probe else [(i, 0) for i in range(most + 1)]:
            start, size = _segment(length, number, most + 1)
            found.append(f"xxhash64({length}, {number}, substr(line, {start} + {move}, {size}))")
    return F.expr(f"array({', '.join(found)})")


#: What is counted in a line, for a first comparison: frequent letters alone, rare ones together.
COUNTED = [*"etaoinshrdlcumwfgypb", "vkjxqz"]
# The lowest of the three bits of each count.
LOW_BITS = sum(1 << (3 * i) for i in range(len(COUNTED)))


def _with_letter_counts(lines: DataFrame) -> DataFrame:
    """``line_id``, ``line`` and ``letters``: how often the counted letters occur, modulo eight, in three bits each.

    Letters are taken away one after another, frequent ones first, so each step reads a shorter rest.
    """
    rests = lines.select("line_id", "line", F.replace("line", F.lit(" "), F.lit("")).alias("rest0"))
    counts, taken = [], 0
    for i, letters in enumerate(COUNTED):
        before = taken
        for letter in letters:
            taken += 1
            rests = rests.withColumn(f"rest{taken}", F.replace(f"rest{taken - 1}", F.lit(letter), F.lit("")))
        counts.append(f"shiftleft(cast((octet_length(rest{before}) - octet_length(rest{taken})) & 7 as bigint), {3 * i})")
    return rests.select("line_id", "line", F.expr(" | ".join(counts)).alias("letters"))


def _counts_within(a: str, b: str, most: int) -> str:
    """SQL for whether the letter counts differ by ``most`` at most in total.

    Which counts are odd is compared first, in one step.
    """
    less = lambda x, y, i: f"((shiftright({x}, {3 * i}) & 7) - (shiftright({y}, {3 * i}) & 7)) & 7"
    apart = " + ".join(f"least({less(a, b, i)}, {less(b, a, i)})" for i in range(len(COUNTED)))
    return f"bit_count(({a} ^ {b}) & {LOW_BITS}L) <= {most} and {apart} <= {most}"


def near_lines(lines: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Pairs ``a``-``b`` of the ``line_id`` of different lines at most ``max_edits`` edits apart.

    ``lines`` has ``line_id`` and ``line``, each line once. Letter counts are compared within the join, so
    many lines that share a segment but differ elsewhere make no pairs.
    """
    sized = saved(_with_letter_counts(lines), "counted-lines").withColumn("chars", F.length("line"))

    def side(probe: bool, name: str) -> DataFrame:
        signature = F.posexplode(_signatures(max_edits, probe)).alias(f"number_{name}", "signature")
        return sized.select(signature, F.col("line_id").alias(name), F.col("letters").alias(f"letters_{name}"))

    # The first substrings are for lines of the same length, which look each other up: once is enough.
    alike = len(_moves(max_edits, 0))
    once = f"if(number_b < {alike}, a < b, a <> b)"
    # An edit takes one letter away, adds one, or both.
    alike_letters = _counts_within("letters_a", "letters_b", 2 * max_edits)
    found = side(False, "a").drop("number_a").join(side(True, "b"), "signature").where(f"{once} and {alike_letters}")
    pairs = saved(found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "line-pairs")
    asked = saved(pairs.select(F.explode(F.array("a", "b")).alias("line_id")).distinct(), "line-ids")
    known = saved(sized.select("line_id", "line").join(small_side(asked), "line_id"), "lines")
    known = known.select("line_id", F.split("line", "").alias("signs"))
    both = pairs.join(known.toDF("a", "signs_a"), "a").join(known.toDF("b", "signs_b"), "b")
    return both.where(edit_distance_within("signs_a", "signs_b", max_edits)).select("a", "b")


def repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, least_chars: int = 1, near_chars: int = 1) -> DataFrame:
    """Every line that occurs more than once, in any document: one row for each occurrence.

    Columns: ``doc_id``, ``line_no`` (from 0), ``class_id`` (equal for lines that are linked),
    ``occurrences`` (lines in the class), ``links`` (different lines at most ``max_edits`` edits away)
    and ``first``, true for the one to keep: the smallest ``doc_id``, then ``line_no``. Spaces around a
    line do not count, and blank lines are none. Lines of every length are compared, unless ``least_chars``
    leaves shorter ones alone or ``near_chars`` has them compared for equality only. Null and empty texts have no lines; rows
    without a ``doc_id`` are left out, and rows that share one are one document. Lines are told
    apart by 64-bit hashes: among a billion different ones, one pair is confused with a chance of 3%.
    """
    lines = _lines(docs.where("doc_id is not null"), least_chars)
    places = saved(lines.select("doc_id", "line_no", "line_id").distinct(), "line-places")
    numbers = places.groupBy("line_id").agg(F.count("*").alias("occurrences"), F.min(F.struct("doc_id", "line_no")).alias("place"))
    numbers = saved(numbers, "line-numbers")
    # Of equal lines the first one is compared.
    repeated = small_side(numbers.where("occurrences > 1").select("line_id", "place"))
    single = lines.where(F.length("line") >= near_chars).join(repeated, "line_id", "left")
    single = single.where(F.col("place").isNull() | (F.struct("doc_id", "line_no") == F.col("place")))
    pairs = saved(near_lines(single, max_edits), "near-lines")
    links = pairs.select(F.explode(F.array("a", "b")).alias("line_id")).groupBy("line_id").agg(F.count("*").alias("links"))
    classes = connected_components(pairs).toDF("line_id", "class_id")
    named = numbers.join(classes, "line_id", "left").join(links, "line_id", "left")
    named = named.select(
        "line_id", F.coalesce("class_id", "line_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"), "occurrences", "place"
    ).where("occurrences > 1 or links > 0")
    named = saved(named, "line-classes")
    whole = named.groupBy("class_id").agg(F.sum("occurrences").alias("occurrences"), F.min("place").alias("place"))
    of_line = named.select("line_id", "class_id", "links").join(whole, "class_id")
    return places.join(of_line, "line_id").select(
        "doc_id", "line_no", "class_id", "occurrences", "links", (F.struct("doc_id", "line_no") == F.col("place")).alias("first")
    )


def without_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``docs`` without the later occurrences of repeated lines; documents that lose all their lines go.

    Lines under ``LEAST_CHARS`` characters stay, and those under ``NEAR_CHARS`` go only if they are equal to
    an earlier one. Documents that had no text before stay as they are. All columns stay; ``n_chars``, if there, counts
    the text that is left.
    """
    repeats = repeated_lines(docs, max_edits, LEAST_CHARS, NEAR_CHARS).where("not first")
    dropped = repeats.groupBy("doc_id").agg(F.collect_set("line_no").alias("_dropped"))
    kept = "array_join(filter(split(text, '\\n'), (line, i) -> not array_contains(_dropped, i)), '\n')"
    rows = docs.join(dropped, "doc_id", "left").withColumn("text", F.expr(f"if(_dropped is null, text, {kept})"))
    rows = rows.where("_dropped is null or trim(text) <> ''")
    if "n_chars" in docs.columns:
        size = F.length("text").cast(docs.schema["n_chars"].dataType)
        rows = rows.withColumn("n_chars", F.when(F.col("_dropped").isNull(), F.col("n_chars")).otherwise(size))
    return rows.select(*docs.columns)
