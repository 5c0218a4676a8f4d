"""Benchmark decontamination that also finds re-parameterised questions.

Texts are turned into templates: numbers, names and units of measure become
typed slots.  Windows of template words are joined with those of the benchmark
by hash.  A window counts if its slots are unchanged or filled as in most of its
passage: there a value of the item always stands for the same value of the text.
A text that holds enough of an item's windows leaks the item.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.texts import stored

#: Words of a window, and the share of an item's windows that makes a leak.
WINDOW, LEAST_SHARE = 8, 0.34
#: Words of a window that are no slots: fewer say nothing about where a text is from.
LEAST_LITERAL = 3
#: Values of an item that may stand for one value of the text.
MOST_SHARED = 2
#: A benchmark with up to this many windows is sent to every task (under 50 MB);
#: a larger one is joined by shuffling both sides.
BROADCAST_WINDOWS = 1_000_000

UNITS = "mm cm km kg mg ml kb mb gb kwh mph usd eur percent dollars euros cents pounds miles meters metres grams litres liters seconds minutes hours days weeks months years degrees".split()
#: Signs of the slots: private characters, which texts don't use.
NUMBER, NAME, UNIT = "\uE000", "\uE001", "\uE002"
#: Capitalised words wherever they stand, and only those after a lower-case word.
ANY_CAPITALISED, CAPITALISED_INSIDE = r"(?<![\p{L}\d])\p{Lu}\p{Ll}+", r"(?<=\p{Ll} )\p{Lu}\p{Ll}+"


def template_words(text: Column, keep_values: bool = False, names: str = ANY_CAPITALISED) -> Column:
    """Lower-cased words, with a sign for a number, name or unit.

    With ``keep_values`` the word follows its sign.  A number keeps no decimal
    or thousands separators; a name is whatever matches ``names``.
    """
    text = F.regexp_replace(text, r"(?<=\d)[.,](?=\d)", "")
    for pattern, sign in ((r"\d[\p{L}\d]*", NUMBER), (names, NAME), (rf"(?i)\b(?:{'|'.join(UNITS)})\b", UNIT)):
        text = F.regexp_replace(text, pattern, f"{sign}$0" if keep_values else sign)
    return F.array_remove(F.split(F.lower(text), r"[\s\p{Punct}]+"), "")


def _windows(texts: DataFrame, place: str, names: str = ANY_CAPITALISED, shorter: tuple[int, ...] = (), telling: bool = False) -> DataFrame:
    """``texts`` without the text, with a row for each window's place and hash.

    Fewer words than a window has are one window; no words are none.  Texts also get windows of
    the ``shorter`` lengths.  With ``telling``, windows of hardly anything but slots are left out.
    """
    rest = [c for c in texts.columns if c != "text"]
    words = texts.select(*rest, template_words(F.col("text"), names=names).alias("words")).where(F.size("words") > 0)

    def hashes(length: int) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size("words") - length, F.lit(0)))
        return F.transform(places, lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(length))))

    found = words.select("*", F.posexplode(hashes(WINDOW)).alias(place, "window"))
    if telling:
        literal = F.filter(F.slice("words", F.col(place) + 1, WINDOW), lambda w: ~w.isin(NUMBER, NAME, UNIT))
        found = found.where(F.size(literal) >= LEAST_LITERAL)
    found = found.select(*rest, place, "window")
    for length in shorter:
        found = found.union(words.where(F.size("words") > length).select(*rest, F.posexplode(hashes(length)).alias(place, "window")))
    return found


def _fillings(mine: Column, theirs: Column, first: Column) -> Column:
    """Place in the item and both values of each slot in a window that starts at ``first``."""
    signs = f"^[{NUMBER}{NAME}{UNIT}]+"
    both = F.transform(F.arrays_zip(mine.alias("a"), theirs.alias("b")), lambda p, i: F.struct((first + i).alias("at"), p["a"].alias("a"), p["b"].alias("b")))
    slots = F.filter(both, lambda p: p["a"].rlike(signs))
    return F.transform(slots, lambda p: F.struct(p["at"].alias("at"), F.regexp_replace(p["a"], signs, "").alias("a"), F.regexp_replace(p["b"], signs, "").alias("b")))


def _usual_fillings(slots: Column) -> Column:
    """The most frequent text value of each item value in a passage.

    Two item values may have become the same by chance; a text value that
    stands for more of them shows no re-parameterised item and is left out.
    """
    pairs = F.transform(slots, lambda p: F.struct(p["a"].alias("a"), p["b"].alias("b")))
    counted = F.transform(F.array_distinct(pairs), lambda p: F.struct(p["a"].alias("a"), F.size(F.filter(pairs, lambda q: q == p)).alias("n"), (p["a"] == p["b"]).alias("same"), p["b"].alias("b")))
    # Sorted by item value and frequency, the last of each item value is its most frequent one.
    ordered = F.array_sort(counted)
    most = F.filter(ordered, lambda p, i: ~F.get(ordered, i + 1)["a"].eqNullSafe(p["a"]))
    return F.transform(most, lambda p: F.struct(p["a"].alias("a"), p["b"].alias("b")))


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", least_share: float = LEAST_SHARE) -> DataFrame:
    """Documents that hold benchmark items: one row for each pair.

    Columns: the document's and the item's id, ``n_windows`` (different windows
    of the item found), ``share`` of the item's windows, and ``verbatim``
    (no slot was filled anew).  Null and empty texts leak nothing, and neither do items with
    fewer than ``LEAST_LITERAL`` words besides numbers, names and units.  Rows that
    repeat an id count as one document or item.  Other columns are ignored.
    """
    texts = documents.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text")).where("text IS NOT NULL")
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).cast("string").alias("text")).where("text IS NOT NULL")
    # A text may hold the item without capitals where its sentences start.
    own_windows = _windows(items, "item_at", telling=True)
    asked = own_windows.union(_windows(items, "item_at", CAPITALISED_INSIDE, telling=True)).distinct()
    sizes = items.select(F.size(template_words(F.col("text"))).alias("n")).where((F.col("n") >= LEAST_LITERAL) & (F.col("n") < WINDOW)).distinct().collect()
    if asked.count() <= BROADCAST_WINDOWS:
        asked = F.broadcast(asked)
    hits = _windows(texts, "doc_at", shorter=tuple(sorted(r["n"] for r in sizes))).join(asked, "window").select("doc", "item", "doc_at", "item_at")

    total = own_windows.groupBy("item").agg(F.countDistinct("item_at").alias("total"))
    enough = F.col("n_windows") >= least_share * F.col("total")
    likely = hits.groupBy("doc", "item").agg(F.collect_set(F.struct("doc_at", "item_at")).alias("hits"), F.countDistinct("item_at").alias("n_windows"))
    likely = stored(likely.join(total, "item").where(enough).drop("n_windows"), "decontamination/hits")

    filled = items.select("item", template_words(F.col("text"), True).alias("item_words")).dropDuplicates(["item"])
    own = texts.join(likely.select(F.col("doc").alias("d")).distinct(), F.col("doc").eqNullSafe(F.col("d")), "left_semi").select("doc", template_words(F.col("text"), True).alias("doc_words"), F.xxhash64("text").alias("version"))
    both = likely.join(filled, "item").withColumnRenamed("doc", "d").join(own, F.col("d").eqNullSafe(F.col("doc")))

    def compared(hit: Column) -> Column:
        """The slots of one window; windows the same distance apart are one passage."""
        mine, theirs = (F.slice(f"{side}_words", hit[f"{side}_at"] + 1, WINDOW) for side in ("item", "doc"))
        return F.struct(hit["item_at"].alias("item_at"), (hit["doc_at"] - hit["item_at"]).alias("shift"), _fillings(mine, theirs, hit["item_at"]).alias("slots"))

    # Only the windows are multiplied, not the words of the whole text.
    windows = both.select("doc", "version", "item", "total", F.explode(F.transform("hits", compared)).alias("w")).select("doc", "version", "item", "total", "w.*")
    passages = windows.groupBy("doc", "version", "item", "total", "shift").agg(F.collect_list(F.struct("item_at", "slots")).alias("windows"), F.array_distinct(F.flatten(F.collect_list("slots"))).alias("slots"))
    passages = passages.withColumn("usual", _usual_fillings(F.col("slots")))
    passages = passages.withColumn("usual", F.filter("usual", lambda p: F.size(F.filter("usual", lambda q: q["b"] == p["b"])) <= MOST_SHARED))
    unchanged = F.forall("window.slots", lambda p: p["a"] == p["b"])
    as_usual = F.forall("window.slots", lambda p: F.array_contains("usual", F.struct(p["a"].alias("a"), p["b"].alias("b"))))
    same = F.forall("slots", lambda p: p["a"] == p["b"])
    kept = passages.select("doc", "item", "total", "usual", same.alias("same"), F.explode("windows").alias("window")).where(unchanged | as_usual)
    found = kept.groupBy("doc", "item", "total").agg(F.countDistinct("window.item_at").alias("n_windows"), F.bool_or("same").alias("verbatim")).where(enough)
    return found.select(F.col("doc").alias(id_column), F.col("item").alias(item_column), "n_windows", (F.col("n_windows") / F.col("total")).alias("share"), "verbatim")


def without_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Rows are judged one by one, also where they repeat an id or have none.
    """
    row = F.xxhash64(documents[id_column], documents[text_column])
    leaks = find_leaks(documents.select(row.alias("row"), documents[text_column].alias("text")), benchmark, "row").select("row").distinct()
    return documents.join(leaks, row == leaks["row"], "left_anti")
