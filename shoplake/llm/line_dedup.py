"""Remove blocks of lines that an earlier document already holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import small_side, stored

DOCUMENT = ["doc_id", "text_hash"]
CHUNK_LINES = 8
_BLANKS = " \t\r\x0b\x0c"
_REPEATS = "doc_id != first.doc_id OR start > first.end"


def _chunks(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, text_hash, start, end, block, offset, hashes, blank): every text's lines, cut into chunks.

    A chunk begins at a line that is not blank where a hash rolled over it and
    the next such line is divisible by ``CHUNK_LINES``, so the same lines are cut
    alike wherever they stand. ``start`` and ``end`` are a chunk's outer lines
    and ``block`` is their hash. ``hashes`` and ``blank`` tell of the lines from
    ``offset`` up to where the next chunk begins.
    """
    lines = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_hash"), F.split("text", "\n").alias("lines"))
    hashed = lines.where(F.size("lines") > 1).select(
        *DOCUMENT,
        F.transform("lines", lambda x: F.xxhash64(x)).alias("hashes"),
        F.transform("lines", lambda x: F.trim(x, F.lit(_BLANKS)) == "").alias("blank"),
    )
    hashed = hashed.where(F.exists("blank", lambda x: ~x))
    hashed = hashed.withColumn("full", F.filter(F.sequence(F.lit(0), F.size("blank") - 1), lambda i: ~F.get("blank", i)))

    def begins(k: Column) -> Column:
        rolled = F.xxhash64(F.get("hashes", F.get("full", k)), F.get("hashes", F.get("full", k + 1)))
        return (k == 0) | (F.pmod(rolled, F.lit(CHUNK_LINES)) == 0)

    hashed = hashed.withColumn("begins", F.filter(F.sequence(F.lit(0), F.size("full") - 1), begins))

    def chunk(k: Column, i: Column) -> Column:
        start, after = F.get("full", k), F.get("begins", i + 1)
        end = F.get("full", F.coalesce(after, F.size("full")) - 1)
        offset, until = F.when(i == 0, 0).otherwise(start), F.coalesce(F.get("full", after), F.size("hashes") - 1)
        length = until - offset + 1
        return F.struct(
            start.alias("start"),
            end.alias("end"),
            F.xxhash64(F.slice("hashes", start + 1, end - start + 1)).alias("block"),
            offset.alias("offset"),
            F.slice("hashes", offset + 1, length).alias("hashes"),
            F.slice("blank", offset + 1, length).alias("blank"),
        )

    return hashed.select(*DOCUMENT, F.explode(F.transform("begins", chunk)).alias("x")).select(*DOCUMENT, "x.*").where(F.size("hashes") > 1)


def _smallest_blocks(chunks: DataFrame) -> DataFrame:
    """Rows (doc_id, text_hash, start, end, block) of the smallest blocks, which together make up all others.

    These are every two neighbouring lines that are not both blank, and, where
    blank lines lie between two others or at an end of the text, all of them
    with the lines around them. Of ``repeated`` chunks only those that reach
    beyond the chunk are given.
    """
    last = F.size("blank") - 1
    chunks = chunks.withColumn("full", F.filter(F.sequence(F.lit(0), last), lambda i: (i == 0) | (i == last) | ~F.get("blank", i)))

    def block(first: Column, until: Column) -> Column:
        here = F.xxhash64(F.slice("hashes", first + 1, until - first + 1))
        return F.struct((F.col("offset") + first).alias("start"), (F.col("offset") + until).alias("end"), here.alias("block"))

    def wanted(first: Column, until: Column) -> Column:
        return ~F.col("repeated") | (F.col("offset") + first < F.col("start")) | (F.col("offset") + until > F.col("end"))

    pairs = F.filter(F.sequence(F.lit(0), last - 1), lambda i: ~(F.get("blank", i) & F.get("blank", i + 1)) & wanted(i, i + 1))
    gaps = F.filter(F.sequence(F.lit(0), F.size("full") - 1), lambda k: (F.get("full", k + 1) > F.get("full", k) + 1) & wanted(F.get("full", k), F.get("full", k + 1)))
    blocks = F.concat(F.transform(pairs, lambda i: block(i, i + 1)), F.transform(gaps, lambda k: block(F.get("full", k), F.get("full", k + 1))))
    return chunks.select(*DOCUMENT, F.explode(blocks).alias("x")).select(*DOCUMENT, "x.*")


def _firsts(blocks: DataFrame) -> tuple[DataFrame, int]:
    """(block, first) of every block that occurs more than once, and their number."""
    first = F.min(F.struct("doc_id", "start", "end", "text_hash")).alias("first")
    firsts = stored(blocks.groupBy("block").agg(first, F.count("*").alias("n")).where("n > 1").select("block", "first"), "line-blocks")
    return firsts, firsts.count()


def _as_runs(repeats: DataFrame) -> DataFrame:
    """Blocks that follow each other both in a document and where they occur first, joined: (doc_id, text_hash, start, end, first, first_end)."""
    found = repeats.groupBy(*DOCUMENT).agg(F.array_sort(F.collect_set(F.struct("start", "end", "first"))).alias("found"))

    def begins(i: Column) -> Column:
        here, before = F.get("found", i), F.get("found", i - 1)
        same = (here["first"]["doc_id"] == before["first"]["doc_id"]) & (here["first"]["text_hash"] == before["first"]["text_hash"])
        along = here["start"] - here["first"]["start"] == before["start"] - before["first"]["start"]
        return (i == 0) | ~(same & along & (here["start"] <= before["end"]))

    found = found.select(*DOCUMENT, "found", F.filter(F.sequence(F.lit(0), F.size("found") - 1), begins).alias("begins"))

    def run(i: Column, k: Column) -> Column:
        here, until = F.get("found", i), F.get("found", F.coalesce(F.get("begins", k + 1), F.size("found")) - 1)
        return F.struct(here["start"].alias("start"), until["end"].alias("end"), here["first"].alias("first"), until["first"]["end"].alias("first_end"))

    runs = found.select(*DOCUMENT, F.explode(F.transform("begins", run)).alias("x")).select(*DOCUMENT, "x.*")
    first = [F.col(f"first.{name}").alias(f"first_{name}") for name in ("doc_id", "text_hash", "start")]
    return runs.select(*DOCUMENT, "start", "end", *first, "first_end")


def _text_of(start: Column, end: Column) -> Column:
    return F.array_join(F.slice("lines", start + 1, end - start + 1), "\n")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated blocks of lines cut out of ``text``, and the number of lines cut in ``removed_lines``.

    A block is two or more lines in a row that are not all blank. Where it occurs
    in the smallest doc_id (and first there) it stays; everywhere else it goes,
    whatever lines surround it. Texts are cut into chunks whose ends depend on the
    lines alone, and repeated chunks are found first. In the other chunks, and
    across the ends of all, every pair of neighbouring lines is looked up. Pieces
    that follow each other in both places are joined to the whole block. Hashes
    only propose blocks, and each is compared with the text of the one that
    stays before it is cut. The rest of a text keeps its bytes. A text
    that repeats others throughout becomes empty; no row is dropped, and of each
    line the first occurrence stays.

    Blank blocks and single lines stay, and of several blank lines at the edge of
    a block all but the nearest can stay. Rows with a NULL doc_id or text pass
    unchanged, and rows sharing a doc_id count as one document, so they do not
    repeat each other. A column named removed_lines is replaced.
    """
    # both sides of each join come from storage, so Spark can split a block that very many documents hold
    chunks = stored(_chunks(docs), "line-chunks")
    firsts, n_chunks = _firsts(chunks.where("end > start"))
    repeated = F.coalesce(F.expr(f"end > start AND ({_REPEATS})"), F.lit(False))
    chunks = stored(chunks.join(small_side(firsts, n_chunks), "block", "left").withColumn("repeated", repeated), "line-chunks")
    blocks = stored(_smallest_blocks(chunks), "line-blocks")
    firsts, n_blocks = _firsts(blocks)
    columns = [*DOCUMENT, "start", "end", "first"]
    repeats = blocks.join(small_side(firsts, n_blocks), "block").where(_REPEATS).select(columns)
    repeats = repeats.unionByName(chunks.where("repeated").select(columns))
    runs = stored(_as_runs(repeats), "line-blocks")

    place = ["first_doc_id", "first_text_hash", "first_start", "first_end"]
    wanted = runs.select(*place).distinct().groupBy(*place[:2]).agg(F.collect_list(F.struct(*place[2:])).alias("spans"))
    wanted = stored(wanted, "line-blocks")
    texts = docs.where("text IS NOT NULL").select(F.col("doc_id").alias(place[0]), F.xxhash64("text").alias(place[1]), "text")
    texts = texts.join(small_side(wanted, n_chunks + n_blocks), place[:2]).select(*place[:2], F.split("text", "\n").alias("lines"), "spans")
    original = F.transform("spans", lambda s: F.struct(s[place[2]].alias(place[2]), s[place[3]].alias(place[3]), _text_of(s[place[2]], s[place[3]]).alias("original")))
    texts = texts.select(*place[:2], F.explode(original).alias("x")).select(*place[:2], "x.*")
    texts = stored(texts.dropDuplicates(place), "line-blocks")
    cuts = runs.join(texts, place).groupBy(*DOCUMENT).agg(F.collect_list(F.struct("start", "end", "original")).alias("cuts"))

    joined = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("text_hash"), "text").join(cuts, DOCUMENT, "left")
    joined = joined.select("doc", "cuts", F.when(F.col("cuts").isNotNull(), F.split("text", "\n")).alias("lines"))
    same = F.filter("cuts", lambda c: _text_of(c["start"], c["end"]) == c["original"])
    joined = joined.select("doc", "lines", F.array_sort(F.transform(same, lambda c: F.struct(c["start"].alias("start"), c["end"].alias("end")))).alias("cuts"))

    def between(i: Column) -> Column:
        after = F.coalesce(F.get("cuts", i - 1)["end"], F.lit(-1)) + 1
        until = F.coalesce(F.get("cuts", i)["start"], F.size("lines"))
        return F.slice("lines", after + 1, F.greatest(until - after, F.lit(0)))

    rest = F.flatten(F.transform(F.sequence(F.lit(0), F.size("cuts")), between))
    joined = joined.select("doc", "lines", F.when(F.size("cuts") > 0, rest).alias("rest"))
    text = F.when(F.col("rest").isNull(), F.col("doc.text")).otherwise(F.array_join("rest", "\n"))
    removed = F.when(F.col("rest").isNull(), 0).otherwise(F.size("lines") - F.size("rest"))
    return joined.select(F.col("doc").withField("text", text).withField("removed_lines", removed).alias("doc")).select("doc.*")
