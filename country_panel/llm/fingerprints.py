"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches of text passages.

A text is cut into passages after words chosen by their own hashes, so that an
inserted word changes one passage and leaves all others as they were.
Their digests are dealt out to blocks of a few passages, and in each block every
digest is added to three cells, which hold a count, the digests combined by XOR and
the digests' checksums combined by XOR. Subtracting the cells of two versions leaves
only what differs. Cells with a single digest are peeled off, which frees others,
until all differing digests are found. A block that can't be peeled is tried again
with more cells.

Everything is a column expression: no Python runs on the data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from country_panel.llm.storage import table, text_bytes

# One word in so many ends a passage.
PASSAGE_WORDS = 16
BLOCK_PASSAGES = 8
# Cells of a written block, then those tried one after the other to recover what differs.
CELLS = (12, 36, 96, 300)
ROUNDS = 8
RANGE_BYTES = 8 << 20
MOST_RANGES = 1 << 16


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def passages(text: Column) -> Column:
    """The distinct digests of a text's passages in ascending order; they have 63 bits and are not negative."""
    words = F.filter(F.split(F.translate(text, "\t\n\x0B\f\r", " " * 5), " "), lambda w: w != "")

    def digests(hashes: Column, ends: Column) -> Column:
        start = lambda i: F.coalesce(F.get(ends, i - 1), F.lit(0))
        return F.transform(ends, lambda end, i: F.shiftrightunsigned(F.xxhash64(F.slice(hashes, start(i) + 1, end - start(i))), 1))

    def cut(hashes: Column) -> Column:
        chosen = F.filter(F.transform(hashes, lambda h, i: F.when(h % PASSAGE_WORDS == 0, i + 1)), lambda end: end.isNotNull())
        ends = F.filter(F.array_union(chosen, F.array(F.size(hashes))), lambda end: end > 0)
        return _let(ends, lambda ends: F.array_sort(F.array_distinct(digests(hashes, ends))))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), cut)


def _n_blocks(n_passages: Column) -> Column:
    """A power of two, so that texts of about the same length mostly have as many."""
    return F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(F.lit(1.0), n_passages / BLOCK_PASSAGES)))).cast("int")


def _in_blocks(digests: Column, blocks: Column) -> Column:
    """Ascending digests as one array for each of the ``blocks``, which are equal ranges of digests."""
    numbers = F.concat(F.transform(digests, lambda d: F.shiftright(F.shiftright(d, 32) * blocks, 31).cast("int")), F.array(blocks))

    def starts(numbers: Column) -> Column:
        """Where each block begins: the place of the first digest that is in it or a later one."""
        return F.flatten(F.transform(numbers, lambda b, i: F.array_repeat(i, b - F.coalesce(F.get(numbers, i - 1), F.lit(-1)))))

    def parts(starts: Column) -> Column:
        part = lambda i: F.slice(digests, starts[i] + 1, starts[i + 1] - starts[i])
        return F.transform(F.sequence(F.lit(0), blocks - 1), part)

    return _let(_let(numbers, starts), parts)


def _check(digest: Column) -> Column:
    return F.hash(digest)


def _place(digest: Column, third: int, cells: int) -> Column:
    """A digest's cell within each third of a block, from bits of its own."""
    return F.shiftrightunsigned(digest, 14 * third).bitwiseAND(16383) % (cells // 3)


def _cell(n: Column, digests: Column, checks: Column) -> Column:
    return F.struct(n.cast("int").alias("n"), digests.cast("long").alias("digests"), checks.cast("int").alias("checks"))


def _added(cell: Column, digests: Column, sign: int) -> Column:
    return F.aggregate(digests, cell, lambda c, d: _cell(c["n"] + sign, c["digests"].bitwiseXOR(d), c["checks"].bitwiseXOR(_check(d))))


def _sketch(digests: Column, cells: int, less: Column | None = None) -> Column:
    """The cells of a block's digests, with those of ``less`` subtracted."""
    none = _cell(F.lit(0), F.lit(0), F.lit(0))

    def cell(i: Column, third: int) -> Column:
        own = _added(none, F.filter(digests, lambda d: _place(d, third, cells) == i), 1)
        return own if less is None else _added(own, F.filter(less, lambda d: _place(d, third, cells) == i), -1)

    def cells_of(third: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(cells // 3 - 1)), lambda i: cell(i, third))

    return F.concat(*map(cells_of, range(3)))


def _peeled(sketch: Column, cells: int) -> Column:
    """The digests that a subtracted sketch holds, or null if it can't be peeled."""

    def single(c: Column) -> Column:
        return (F.abs(c["n"]) == 1) & (c["checks"] == _check(c["digests"]))

    width = cells // 3

    def placed(c: Column) -> Column:
        """A found digest with its three cells."""
        return F.struct(c["n"].alias("n"), c["digests"].alias("digests"), c["checks"].alias("checks"),
                        *[(_place(c["digests"], third, cells) + third * width).alias(f"cell{third}") for third in range(3)])

    def without(sketch: Column, found: Column) -> Column:
        def less(c: Column, i: Column) -> Column:
            def own(third: int) -> Column:
                return F.filter(found, lambda f: f[f"cell{third}"] == i)

            return F.aggregate(F.when(i < width, own(0)).when(i < 2 * width, own(1)).otherwise(own(2)), c, lambda s, f: _cell(
                s["n"] - f["n"], s["digests"].bitwiseXOR(f["digests"]), s["checks"].bitwiseXOR(f["checks"])))

        return F.transform(sketch, less)

    def state_of(sketch: Column, found: Column, stuck: Column) -> Column:
        return F.struct(sketch.alias("sketch"), found.alias("found"), stuck.alias("stuck"))

    def peel(state: Column, _: Column) -> Column:
        """One round; once no cell holds a single digest, further rounds would change nothing."""
        singles = F.array_distinct(F.filter(state["sketch"], single))
        return F.when(state["stuck"], state).otherwise(_let(singles, lambda singles: F.when(
            F.size(singles) == 0, state_of(state["sketch"], state["found"], F.lit(True))
        ).otherwise(_let(F.transform(singles, placed), lambda found: state_of(
            without(state["sketch"], found), F.concat(state["found"], found["digests"]), F.lit(False))))))

    start = state_of(sketch, F.array().cast("array<long>"), F.lit(False))
    empty = lambda c: (c["n"] == 0) & (c["digests"] == 0) & (c["checks"] == 0)
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, peel, lambda s: F.when(F.forall(s["sketch"], empty), s["found"]))


def sketched(digests: Column, blocks: Column | None = None) -> Column:
    """The sketch of each block of a text's digests."""
    blocks = _n_blocks(F.size(digests)) if blocks is None else blocks
    return _let(blocks, lambda n: F.transform(_in_blocks(digests, n), lambda own: _sketch(own, CELLS[0])))


def fingerprint(digests: Column, sketches: Column) -> Column:
    """A text's sketches in writing: its number of passages, then the cells of all blocks."""
    cell = lambda c: F.concat_ws(".", c["n"], F.hex(c["digests"]), F.hex(c["checks"]))
    block = lambda cells: F.array_join(F.transform(cells, cell), ",")
    return F.concat_ws(":", F.size(digests), F.array_join(F.transform(sketches, block), ";"))


def differing(a: Column, b: Column) -> Column:
    """The digests that only one of two texts has; ``a`` and ``b`` have their ``digests`` and ``sketches``.

    The sketches are subtracted block by block and peeled. Those of the text with fewer
    blocks are first made anew for as many as the other has. A block that can't be peeled
    is tried with more cells and, should all sizes fail, compared digest by digest.
    """

    def subtracted(x: Column, y: Column) -> Column:
        return F.zip_with(x, y, lambda c, d: _cell(c["n"] - d["n"], c["digests"].bitwiseXOR(d["digests"]), c["checks"].bitwiseXOR(d["checks"])))

    def found(block: Column) -> Column:
        tries = [_peeled(_sketch(block["a"], n, block["b"]), n) for n in CELLS[1:]]
        plain = F.concat(F.array_except(block["a"], block["b"]), F.array_except(block["b"], block["a"]))
        return F.coalesce(_peeled(subtracted(block["x"], block["y"]), CELLS[0]), *tries, plain)

    def compared(blocks: Column) -> Column:
        fitting = lambda text: F.when(F.size(text["sketches"]) == blocks, text["sketches"]).otherwise(sketched(text["digests"], blocks))
        sides = F.arrays_zip(
            _in_blocks(a["digests"], blocks).alias("a"), _in_blocks(b["digests"], blocks).alias("b"), fitting(a).alias("x"), fitting(b).alias("y"),
        )
        return F.flatten(F.transform(sides, lambda z: F.when(z["x"] == z["y"], F.array().cast("array<long>")).otherwise(found(z))))

    return _let(F.greatest(F.size(a["sketches"]), F.size(b["sketches"])), compared)


def likeness(a: Column, b: Column) -> Column:
    """Shared passages over all passages of two texts, from what peeling finds to differ; 1 if neither has any."""
    total = F.size(a["digests"]) + F.size(b["digests"])
    return F.when(total == 0, F.lit(1.0)).otherwise(_let(F.size(differing(a, b)), lambda d: (total - d) / (total + d)))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text, next_text``: each whole text and that of the next larger id; the first follows the last.

    Ids are cut into ranges of about equal size at ids that exist. The document at
    each cut also goes to the range before, whose last document it follows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(-(1 << 63))).alias("at"))
    ranges = min(MOST_RANGES, 1 + text_bytes(texts) // RANGE_BYTES)
    shares = [i / ranges for i in range(1, ranges)]
    cuts = texts.agg(F.min("at"), F.percentile_approx("at", shares or [0.5], max(10_000, 10 * ranges))).first()
    starts = sorted({cuts[0], *(cuts[1] if shares else [])} - {None})
    if not starts:
        return texts.select("doc_id", "text", F.col("text").alias("next_text"))
    # Ranges are found in two steps, so that each document is compared with few cuts.
    step = max(1, round(len(starts) ** 0.5))
    groups = [starts[i : i + step] for i in range(0, len(starts), step)]
    cut_ids = F.lit([g[0] for g in groups])
    group = F.size(F.filter(cut_ids, lambda s: s <= F.col("at")))
    nested = F.array(*[F.lit(g) for g in groups])
    placed = texts.withColumn("group", group).withColumn("lower", F.filter(nested[F.col("group") - 1], lambda s: s <= F.col("at")))
    own = (F.col("group") - 1) * step + F.size("lower") - 1
    copies = F.array(F.struct(own.alias("range"), F.lit(False).alias("lent")))
    lent = F.array(F.struct(F.pmod(own - 1, F.lit(len(starts))).alias("range"), F.lit(True).alias("lent")))
    dealt = placed.select("doc_id", "text", "at", F.explode(
        F.when(F.element_at("lower", -1) == F.col("at"), F.concat(copies, lent)).otherwise(copies)
    ).alias("to")).select("doc_id", "text", "at", "to.range", "to.lent")
    following = Window.partitionBy("range").orderBy("lent", "at", "text")
    return dealt.withColumn("next_text", F.lead("text").over(following)).where("not lent").select("doc_id", "text", "next_text")


def edited(text: Column, following: Column) -> Column:
    """A text whose second half is replaced by the beginning of another."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(following, F.lit(1), half))


def fingerprinted(docs: DataFrame) -> DataFrame:
    """Fingerprints of every whole text and of an edited version, and how alike they are.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``. Null texts count as empty; a row without id comes
    first. Rows with the same id follow each other in the order of their texts.
    """
    texts = with_next_text(docs).withColumn("edited", edited(F.col("text"), F.col("next_text")))
    rows = F.struct(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        *[_let(passages(F.col(text)), lambda d: F.struct(d.alias("digests"), sketched(d).alias("sketches"))).alias(name)
          for text, name in (("text", "own"), ("edited", "changed"), ("next_text", "following"))],
    )
    written = lambda x: fingerprint(x["digests"], x["sketches"])
    return texts.select(_let(rows, lambda r: F.struct(
        r["doc_id"].alias("doc_id"), r["n_chars"].alias("n_chars"), r["edited_sha256"].alias("edited_sha256"),
        written(r["own"]).alias("fingerprint"), written(r["changed"]).alias("edited_fingerprint"),
        likeness(r["own"], r["changed"]).alias("near_edited"), likeness(r["own"], r["following"]).alias("near_next"),
    )).alias("row")).select("row.*")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return fingerprinted(table(spark, data_dir, "documents"))
