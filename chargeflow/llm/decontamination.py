"""Find benchmark items inside documents, with Spark's own functions only.

Both sides are cut into windows of 3, 6 or 12 words, longer ones for longer items. Each window
has a 60-bit SimHash: alike windows differ in few bits. Fingerprints at most three bits apart
agree in at least one of four blocks of 15 bits, so joining on the blocks finds every such
pair. What is found is then compared in full: five-word shingles of the item and of the
passage of the same length, each weighted by how rare it is among the items.

A document's windows stand side by side, an item's start at every word. Wherever an item stands
in a document, one of the document's windows therefore lies within it, word for word.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeflow.operators.materialize import materialize

SHINGLE = 5
TILE = 12
BLOCKS, BLOCK_BITS, RADIUS = 4, 15, 3
#: Bits 0, 5, 10, ..., 55: twelve counters of five bits in a number.
_COUNTERS = sum(1 << bit for bit in range(0, 60, 5))
#: Index rows (about 40 bytes each) that are broadcast at most.
MOST_BROADCAST_ROWS = 1_000_000


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits; null has none."""
    lowered = F.lower(F.coalesce(text.cast("string"), F.lit("")))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")


def window_length(n_words: int) -> int:
    """Words in a window for items of so many words.

    An unchanged run of ``2 * length - 1`` words holds a whole window of the document. Passages
    that are 0.8 similar have such a run: each changed word costs five shingles, so there is one
    among 45 words at most, or a few at the ends.
    """
    return 3 if n_words < 11 else 6 if n_words < 27 else TILE


def simhash(window: Column, length: Column) -> Column:
    """For each of 60 bits, whether most of the ``length`` word hashes in ``window`` have it set."""
    bits = F.lit(0).cast("long")
    for lane in range(5):
        own = lambda x: F.shiftrightunsigned(x, lane).bitwiseAND(F.lit(_COUNTERS))
        total = F.aggregate(window, F.lit(0).cast("long"), lambda total, x: total + own(x))
        # A counter over half of the length reaches 16, its highest bit.
        over = (total + F.lit(_COUNTERS) * (15 - F.floor(length / 2))).bitwiseAND(F.lit(_COUNTERS << 4))
        bits = bits.bitwiseOR(F.shiftleft(F.shiftrightunsigned(over, 4), lane))
    return bits


def _join_rows(windows: DataFrame) -> DataFrame:
    """``block``, ``at`` and ``bits`` for each of the four blocks of every window's fingerprint.

    ``windows`` has ``at`` and ``window``. The block's number and the window's length are part of
    the join key ``block``.
    """
    others = [c for c in windows.columns if c != "window"]
    length = F.size("window")
    hashed = windows.select(*others, simhash(F.col("window"), length).alias("bits"), length.alias("length"))
    mask = (1 << BLOCK_BITS) - 1
    part = lambda k: F.shiftrightunsigned("bits", k * BLOCK_BITS).bitwiseAND(F.lit(mask)) + (F.col("length") * BLOCKS + k) * (mask + 1)
    return hashed.select(*others, "bits", F.explode(F.array(*[part(k) for k in range(BLOCKS)])).alias("block"))


def _hashes(words: Column, length: int) -> Column:
    """The words' hashes, and ``length - 1`` zeros that fill up the last window.

    Items are cut with no zeros added: a window of zeros would match the end of every document.
    """
    return F.concat(F.transform(words, lambda w: F.xxhash64(w)), F.array_repeat(F.lit(0).cast("long"), length - 1))


def _tiles(hashes: str, step: int, length: int) -> Column:
    """Runs of ``length`` hashes that start every ``step`` words, from a column of :func:`_hashes`."""
    n_words = F.size(hashes) - (length - 1)
    starts = F.sequence(F.lit(1), F.greatest(n_words, F.lit(1)), F.lit(step))
    cut = F.transform(starts, lambda i: F.slice(hashes, i, length))
    return F.when(n_words > 0, cut).otherwise(F.array().cast("array<array<long>>"))


def _shingles(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(words, i, SHINGLE), " ")))


def find_benchmark_items(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Documents that hold a passage at least ``similarity`` alike to a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Returns one row
    per document and item: ``doc_id``, ``item_id``, ``similarity`` of the best passage, and
    ``first_word``, where it starts. Case, punctuation and white space don't count. Items of
    fewer than five words are too short to tell and never match, nor do null or empty texts.
    Rows with a null ``doc_id`` or ``item_id`` are left out, repeated rows give one result, and
    other columns are ignored.
    """
    items = items.where("item_id is not null").select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") >= SHINGLE).distinct()
    sizes = [r.n for r in items.select(F.size("words").alias("n")).distinct().collect()]
    lengths = sorted({window_length(n) for n in sizes})
    documents = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    index = None
    for length in lengths:
        own = items.where(F.size("words").isin([n for n in sizes if window_length(n) == length]))
        windows = own.select("item_id", _hashes(F.col("words"), 1).alias("hashes")).select("item_id", F.posexplode(_tiles("hashes", 1, length)).alias("at", "window"))
        entry = _join_rows(windows).withColumnsRenamed({"at": "item_at", "bits": "item_bits"})
        index = entry if index is None else index.unionByName(entry)
    if index is None:
        return documents.select("doc_id", F.lit(None).cast(items.schema["item_id"].dataType).alias("item_id"), F.lit(0.0).alias("similarity"), F.lit(0).alias("first_word")).limit(0)

    index = materialize(index)
    index = F.broadcast(index) if index.count() <= MOST_BROADCAST_ROWS else index
    corpus = documents.select("doc_id", _hashes(words_of(F.col("text")), TILE).alias("hashes"))
    tiles = corpus.select("doc_id", F.posexplode(_tiles("hashes", TILE, TILE)).alias("tile", "hashes"))
    cut = [(start, n) for n in lengths for start in range(0, TILE, n)]
    windows = F.array(*[F.struct((F.col("tile") * TILE + start).alias("at"), F.slice("hashes", start + 1, n).alias("window")) for start, n in cut])
    probes = _join_rows(tiles.select("doc_id", F.explode(windows).alias("own")).select("doc_id", "own.*"))
    near = F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS
    found = probes.join(index, "block").where(near)
    candidates = materialize(found.select("doc_id", "item_id", F.greatest(F.col("at") - F.col("item_at"), F.lit(0)).alias("first_word")).distinct())

    # Shingles that many items share say little about any of them.
    n_items = max(1, items.count())
    shingles = items.select("item_id", F.col("words"), F.explode(_shingles(F.col("words"))).alias("shingle"))
    rarity = shingles.groupBy("shingle").agg(F.log(1 + n_items / F.count_distinct("item_id")).alias("weight"))
    weights = shingles.join(rarity, "shingle").groupBy("item_id", F.size("words").alias("n_words"), "words").agg(F.map_from_entries(F.collect_list(F.struct("shingle", "weight"))).alias("weights"))

    few = candidates.count() <= MOST_BROADCAST_ROWS
    suspects = candidates.groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "first_word")).alias("places"))
    held = documents.join(F.broadcast(suspects) if few else suspects, "doc_id")
    held = held.select("doc_id", words_of(F.col("text")).alias("own"), "places")
    passages = held.select("doc_id", "own", F.explode("places").alias("place")).select("doc_id", "own", "place.*").join(weights, "item_id")
    passages = passages.withColumn("passage", _shingles(F.slice("own", F.col("first_word") + 1, F.col("n_words"))))
    weigh = lambda found: F.aggregate(found, F.lit(0.0), lambda total, x: total + F.coalesce(F.try_element_at("weights", x), F.lit(math.log(1 + n_items))))
    shared = weigh(F.array_intersect("passage", F.map_keys("weights")))
    alike = shared / (weigh(F.col("passage")) + weigh(F.map_keys("weights")) - shared)
    scored = passages.select("doc_id", "item_id", "first_word", alike.alias("similarity")).where(F.col("similarity") >= similarity)
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("at"))).alias("best")
    return scored.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.similarity", (-F.col("best.at")).alias("first_word"))
