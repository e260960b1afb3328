"""Document fingerprints whose difference names the paragraphs that changed.

A fingerprint is an invertible Bloom lookup table. Each paragraph's digest is added to three cells;
a cell keeps how many digests it got and their exclusive or. Subtracting the tables of two versions
cancels what they share. Cells left with one digest reveal it; taking it out of its other cells
reveals more, until the tables are empty. What was revealed are the digests of the paragraphs that
only one version has. If that gets stuck, both versions are compared again in more tables.

Long texts spread over several tables of 48 cells, so the work grows with the text. Their number is a
power of two, so versions of about the same length have equally many and subtract as they are. All
of it runs as SQL functions.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Longer paragraphs count as several, so that an edit inside one leaves the rest alike.
PARAGRAPH = "[^\\n]{1,200}"
#: A digest has one cell of 16 in each third of a table, named by its bits under these masks. Its
#: lowest 24 bits check the others.
_MASKS = f"array({', '.join(f'{15 << shift}L' for shift in (24, 28, 32))})"
_CELLS = "sequence(0L, mask, mask div 15)"
_SINGLE = "(abs(c.n) = 1 and (c.k & 16777215) = (xxhash64(shiftrightunsigned(c.k, 24)) & 16777215))"


def paragraph_digests(text: Column) -> Column:
    """Distinct digests of a text's paragraphs: 40 bits of hash and 24 bits that check them."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))

    def digest(piece: Column) -> Column:
        high = F.xxhash64(piece)
        return high.bitwiseAND(F.lit(-(1 << 24))).bitwiseOR(F.xxhash64(F.shiftrightunsigned(high, 24)).bitwiseAND((1 << 24) - 1))

    return F.array_distinct(F.transform(pieces, digest))


def _table(digests: str) -> str:
    """SQL for one table: three thirds of 16 cells (n digests, exclusive or k)."""
    cell = f"aggregate(filter({digests}, x -> (x & mask) = v), named_struct('n', 0L, 'k', 0L), (s, x) -> named_struct('n', s.n + 1L, 'k', s.k ^ x))"
    return f"transform({_MASKS}, mask -> transform({_CELLS}, v -> {cell}))"


def _each_table(sides: str, tables: str, result: str) -> str:
    """SQL for an array with ``result`` of every table; it reads ``own``, the table's digests by side.

    Digests are dealt to 32 neighbouring tables first, then to each, so long texts aren't read once
    per table.
    """
    own = "transform(near, side -> filter(side, x -> pmod(shiftright(x, 36), m) = t))"
    few = f"transform(sequence(32 * b, least(m, 32 * b + 32) - 1), t -> transform(array({own}), own -> {result})[0])"
    near = f"transform(given, side -> filter(side, x -> pmod(shiftright(x, 36), m) div 32 = b))"
    each = f"flatten(transform(sequence(0L, (m - 1) div 32), b -> transform(array({near}), near -> {few})[0]))"
    return f"transform(array(named_struct('sides', {sides}, 'm', {tables})), all -> transform(array(all.sides), given -> transform(array(all.m), m -> {each})[0])[0])[0]"


def _tables(digests: str, count: str) -> str:
    return _each_table(f"array({digests})", count, _table("own[0]"))


def tables(digests: str) -> Column:
    """The lookup tables of a column of paragraph digests: twelve digests or fewer in each, on average."""
    twelves = f"((size({digests}) - 1) div 12)"
    return F.expr(_tables(digests, f"if(size({digests}) <= 12, 1L, shiftleft(1L, length(bin({twelves}))))"))


def changed_digests(a: str, b: str, a_tables: str, b_tables: str) -> Column:
    """The paragraph digests that only one of two versions has: array of (n, k), n being 1 for ``a`` and -1 for ``b``.

    ``a`` and ``b`` name columns of digests, the others their ``tables``. The version with fewer
    tables is dealt to as many as the other has. If peeling a table gets stuck, its digests are dealt
    to 4 tables, then to 16. Should these fail too, the sets themselves are compared.
    """
    subtracted = "zip_with({}, {}, (x, y) -> zip_with(x, y, (c, d) -> named_struct('n', c.n - d.n, 'k', c.k ^ d.k)))"
    taken = "if((y.k & mask) = v, named_struct('n', s.n - y.n, 'k', s.k ^ y.k), s)"
    rest = f"zip_with(state.cells, {_MASKS}, (third, mask) -> zip_with(third, {_CELLS}, (c, v) -> aggregate(single, c, (s, y) -> {taken})))"
    # Within a third of the table a digest has one cell, so all single ones can go at once.
    step = f"""transform(array(filter(state.cells[r % 3], c -> {_SINGLE})), single ->
        if(size(single) = 0, state, named_struct('cells', {rest}, 'found', concat(state.found, single))))[0]"""
    stuck = "exists(state.cells, third -> exists(third, c -> c.n <> 0 or c.k <> 0))"
    none = "cast(array() as array<struct<n: bigint, k: bigint>>)"

    def peeled(left: str) -> str:
        return f"aggregate(sequence(0, 20), named_struct('cells', {left}, 'found', {none}), (state, r) -> {step}, state -> if({stuck}, null, state.found))"

    def dealt(more: int, q: str) -> str:
        return f"transform(both.sides, side -> filter(side, x -> pmod(shiftright(x, 36), {more} * both.m) = t + {q} * both.m))"

    def retried(more: int) -> str:
        again = peeled(subtracted.format(_table("own[0]"), _table("own[1]")))
        return f"aggregate(sequence(0L, {more - 1}L), {none}, (total, q) -> concat(total, transform(array({dealt(more, 'q')}), own -> {again})[0]))"

    only = "transform(array_except(own[{}], own[{}]), x -> named_struct('n', {}L, 'k', x))"
    exact = f"transform(array({dealt(1, '0')}), own -> concat({only.format(0, 1, 1)}, {only.format(1, 0, -1)}))[0]"
    found = f"coalesce({peeled(subtracted.format('own_table', 'both.b[t]'))}, {retried(4)}, {retried(16)}, {exact})"
    most = f"cast(greatest(size({a_tables}), size({b_tables})) as bigint)"
    same = [f"if(size({t}) = {most}, {t}, {_tables(d, most)})" for d, t in ((a, a_tables), (b, b_tables))]
    return F.expr(f"transform(array(named_struct('sides', array({a}, {b}), 'm', {most}, 'a', {same[0]}, 'b', {same[1]})), both -> flatten(transform(both.a, (own_table, t) -> {found})))[0]")


def likeness(a: str, b: str, a_tables: str, b_tables: str) -> Column:
    """How alike two versions are: 1 for equal sets of paragraphs, 0 for sets with nothing in common."""
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(1 - F.size(changed_digests(a, b, a_tables, b_tables)) / total)


def fingerprint(cells: str) -> Column:
    """A column of ``tables`` as text; unused cells are a dot."""
    return F.expr(f"array_join(transform(flatten(flatten({cells})), c -> if(c.n = 0, '.', concat(c.n, ':', hex(c.k)))), ' ')")


def with_next_text(documents: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): each text and that of the next greater id, after the last the first.

    Null texts are empty. Documents are dealt to ranges of ids, as many as the session has shuffle
    partitions; the first document of a range also goes to the range before. So texts are
    shuffled once. Rows with equal ids follow each other; those without an id come first.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("doc_id").cast("double").alias("place"))
    count = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    borders = texts.approxQuantile("place", [k / count for k in range(1, count)], 0.25 / count) if count > 1 else []
    splits = [float("-inf"), *sorted(set(borders)), float("inf")]
    if len(splits) == 2:
        splits.insert(1, 0.0)
    ranged = Bucketizer(splits=splits, inputCol="place", outputCol="range", handleInvalid="keep").transform(texts.fillna(float("-inf"), "place")).drop("place")
    # One row per range, so this small window may run in one task.
    everything = Window.partitionBy(F.lit(0)).orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    in_order = Window.partitionBy(F.lit(0)).orderBy("range")
    heads = ranged.groupBy("range").agg(F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id"))["doc_id"].alias("head"))
    heads = heads.select(F.col("range").alias("of"), "head", F.coalesce(F.lag("range").over(in_order), F.last("range").over(everything)).alias("before"))
    first = (F.col("range") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("head"))
    placed = ranged.join(F.broadcast(heads), first, "left")
    places = F.array(F.struct("range", F.lit(False).alias("guest")), F.struct(F.col("before").alias("range"), F.lit(True).alias("guest")))
    dealt = placed.select("doc_id", "text", F.explode(F.filter(places, lambda p: p["range"].isNotNull())).alias("place")).select("doc_id", "text", "place.*")
    following = F.lead("text").over(Window.partitionBy("range").orderBy("guest", "doc_id"))
    return dealt.withColumn("next_text", following).filter("not guest").select("doc_id", "text", "next_text")


def compared_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and its edited version, and how near they and the next text are.

    The edited version has its last quarter replaced by the start of the next document.
    """
    text, quarter = F.col("text"), F.floor(F.char_length("text") / 4).cast("int")
    edited = F.concat(F.left(text, F.char_length("text") - quarter), F.left("next_text", quarter))
    versions = with_next_text(documents).select("doc_id", "text", edited.alias("edited"), "next_text").select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        paragraph_digests(text).alias("own"), paragraph_digests(F.col("edited")).alias("changed"), paragraph_digests(F.col("next_text")).alias("next"),
    )
    built = versions.withColumns({f"{name}_tables": tables(name) for name in ("own", "changed", "next")})
    near = lambda other: likeness("own", other, "own_tables", f"{other}_tables")
    return built.select("doc_id", "n_chars", "edited_sha256", fingerprint("own_tables").alias("fingerprint"), fingerprint("changed_tables").alias("edited_fingerprint"), near("changed").alias("near_edited"), near("next").alias("near_next"))
