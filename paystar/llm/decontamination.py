"""Benchmark decontamination that also catches questions with other numbers, names or units.

Texts and benchmark items are rewritten as templates: numbers, names in mid-sentence and units after
a number become typed placeholders.  Windows of ten template words, or a whole item if it is shorter, are
looked up by hash at every word of a document.  Where a document matches, the values behind the placeholders
are compared: a re-parameterised question replaces each value of the item by one other value throughout, so a
match that maps one value to several is no copy.  All of it is DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 10
# With other values, so many words that are no placeholders make a passage.  Fewer do, from three on, if there are
# many placeholders around them: a literal word weighs four, a placeholder one.
LEAST_LITERAL = 6
FEW_LITERAL, LEAST_WEIGHT = 3, 4 * LEAST_LITERAL + (WINDOW - LEAST_LITERAL)
# Up to so many benchmark windows (32 bytes each) are broadcast; a larger benchmark is joined by shuffling.
BROADCAST_WINDOWS = 1_000_000

UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb lbs ml cl l ms s sec min h hr hrs hours minutes seconds days weeks "
    "months years meters metres miles feet inches grams liters litres kilometers kilometres kilograms pounds "
    "dollars euros cents percent mph kmh kwh"
).split()
_NAME, _NUMBER, _UNIT = "\u0001", "\u0002", "\u0003"


def _tagged(text: Column) -> Column:
    """Lower-case words between single spaces; a slot's value has the mark of its type in front."""
    text = F.regexp_replace(text, r"[\u0001-\u0003]", " ")
    text = F.regexp_replace(text, r"(?<=\d)[.,:/](?=\d)", "_")
    text = F.regexp_replace(text, r"(?<=[\p{Ll}\d,;] )\p{Lu}(?=\p{Ll})", f"{_NAME}$0")
    text = F.regexp_replace(text, r"(?<![\p{L}\d_])\d[\d_]*", f"{_NUMBER}$0 ")
    text = F.regexp_replace(text, rf"(?<=\d {{1,2}})(?i:{'|'.join(UNITS)})(?![\p{{L}}\d])", f"{_UNIT}$0")
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\d_\u0001-\u0003]+", " "))


def _template(tagged: Column) -> Column:
    return F.regexp_replace(tagged, r"([\u0001-\u0003])[^ ]+", "$1")


def _with_hashes(texts: DataFrame) -> DataFrame:
    """``texts`` with ``hash_1``, ``hash_2``, ``hash_4`` and so on: at each word, the hash of so many template words from there on.

    Each is made from two hashes of half its length, so that a window costs a few hashes of numbers, however long it is.
    """
    texts = texts.withColumn("hash_1", F.transform("template", lambda word: F.xxhash64(word)))
    half = 1
    while 2 * half <= WINDOW:
        # The next level reads this one twice, hence a column of its own.
        joined = _joined_hashes([half, half])
        texts = texts.withColumn(f"hash_{2 * half}", joined)
        half *= 2
    return texts


def _joined_hashes(lengths: list[int]) -> Column:
    """At each word, the hash of neighbouring stretches of the given lengths."""

    def joined(first: Column, at: Column) -> Column:
        ends = [sum(lengths[:k]) for k in range(1, len(lengths))]
        return F.xxhash64(first, *(F.get(f"hash_{n}", at + end) for n, end in zip(lengths[1:], ends, strict=True)))

    return F.transform(f"hash_{lengths[0]}", joined)


def _windows(length: int) -> Column:
    """The hash of the window of ``length`` words at each word.

    A window of nothing but placeholders is hashed with their values: any table of numbers has its template.  Windows that
    reach over the end of the text have hashes too, but never those of whole windows with the same words.
    """
    powers = [1 << k for k in reversed(range(length.bit_length())) if length >> k & 1]
    hashes = _joined_hashes(powers) if len(powers) > 1 else F.col(f"hash_{length}")

    def window(hashed: Column, at: Column) -> Column:
        # Mostly the first word settles it, which spares a look at all of them.
        literal = (F.get("template", at) > _UNIT) | (F.array_max(F.slice("template", at + 1, length)) > _UNIT)
        return F.when(literal, hashed).otherwise(F.xxhash64(F.slice("words", at + 1, length)))

    return F.transform(hashes, window)


def _words(text: Column) -> list[Column]:
    """The words of a tagged text, with the values of its placeholders and without."""
    return [F.split(text, " ").alias("words"), F.split(_template(text), " ").alias("template")]


def _covered(starts: str) -> Column:
    """The item's and the document's word at each place of the windows that begin at ``starts``."""
    places = F.array_distinct(F.flatten(F.transform(starts, lambda at: F.sequence(at, at + F.col("length") - 1))))
    return F.transform(
        places,
        lambda at: F.struct(F.get("item_words", at - 1).alias("item"), F.get("doc_words", at + F.col("shift") - 1).alias("doc")),
    )


def _replaced_alike(slots: Column) -> Column:
    """Whether each of the item's values stands for one value of the document."""
    pairs = F.array_distinct(F.transform(slots, lambda pair: F.concat_ws(" ", pair["item"], pair["doc"])))
    return F.size(pairs) == F.size(F.array_distinct(F.transform(slots, lambda pair: pair["item"])))


def _is_slot(pair: Column) -> Column:
    return pair["item"] <= _UNIT + "\U0010ffff"


def find_contamination(
    rows: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id", item_id: str = "item_id"
) -> DataFrame:
    """Every ``doc_id`` and ``item_id`` with a shared passage, and the number of ``windows`` that match.

    Whole texts are searched.  A passage counts from ten words on, or as a whole item if that is shorter, even
    one word.  With the same values it always counts, with others if enough of its words are no placeholders.
    Null texts and items, and those without a word, match nothing.  Items with equal
    text are all reported, repeated ids of documents or items once.  Other columns are ignored.
    """
    documents = rows.select(rows[doc_id].alias("doc_id"), rows[text].alias("text"))
    # After an unfinished sentence, such as a question's number, an item's first word looks like a name.
    inside = F.regexp_replace(_tagged(F.concat(F.lit("a "), benchmark["text"])), "^a ?", "")
    items = benchmark.select(
        benchmark[item_id].alias("item_id"), F.explode(F.array(_tagged(benchmark["text"]), inside)).alias("tagged")
    )
    items = items.where("tagged != ''").distinct().select("item_id", F.xxhash64("tagged").alias("item_text"), *_words(F.col("tagged")))
    items = items.withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    items = items.checkpoint()
    lengths = sorted(row["length"] for row in items.select("length").distinct().collect()) or [WINDOW]
    hashed = _with_hashes(items)
    known = reduce(
        DataFrame.unionByName,
        [hashed.where(F.col("length") == n).select(*items.columns, F.posexplode(_windows(n)).alias("pos", "hash")) for n in lengths],
    )
    known = known.withColumn("item_at", F.col("pos") + 1).where("pos + length <= size(words)")
    literal = F.filter(F.slice("template", F.col("item_at"), F.col("length")), lambda word: word > _UNIT)
    rich = (F.size(literal) >= LEAST_LITERAL).alias("rich")
    known = known.select("item_id", "item_text", "length", "hash", "item_at", rich).checkpoint()
    hint = F.broadcast if known.count() <= BROADCAST_WINDOWS else (lambda frame: frame)

    # No filter on the tagged text: it would be pushed down to the scan, and every text be tagged twice.
    split = documents.select("doc_id", F.xxhash64("text").alias("doc_text"), _tagged(F.col("text")).alias("tagged"))
    split = _with_hashes(split.select("doc_id", "doc_text", *_words(F.col("tagged"))))
    split = split.select("doc_id", "doc_text", F.size("words").alias("size"), F.concat(*map(_windows, lengths)).alias("hashes"))
    # The outer form keeps Spark from filtering by the size of the array, for which it would compute all of it twice.
    windows = split.select("doc_id", "doc_text", "size", F.posexplode_outer("hashes").alias("pos", "hash"))
    windows = windows.withColumn("doc_at", F.col("pos") % F.col("size") + 1)
    # Windows of one passage lie on one diagonal; within it, each value must be replaced alike.
    shift = (F.col("doc_at") - F.col("item_at")).alias("shift")
    passages = windows.join(hint(known), "hash").groupBy("doc_id", "doc_text", "item_id", "item_text", "length", shift).agg(
        F.collect_set("item_at").alias("starts"), F.collect_set(F.when(F.col("rich"), F.col("item_at"))).alias("rich")
    )
    passages = passages.checkpoint()

    # The values behind the placeholders, for the few documents that match.
    matching = passages.select("doc_id", "doc_text").distinct()
    texts = documents.withColumn("doc_text", F.xxhash64("text")).join(matching, ["doc_id", "doc_text"]).distinct()
    texts = texts.select("doc_id", "doc_text", F.split(_tagged(F.col("text")), " ").alias("doc_words"))
    asked = items.select("item_id", "item_text", F.col("words").alias("item_words"))
    pairs = passages.join(asked, ["item_id", "item_text"]).join(texts, ["doc_id", "doc_text"])
    pairs = pairs.select("*", _covered("starts").alias("all_words"), _covered("rich").alias("rich_words"))
    slots, rich_slots = F.filter("all_words", _is_slot), F.filter("rich_words", _is_slot)
    # A name that stays the same says as much as any other word.
    literals = F.size(F.filter("all_words", lambda x: ~_is_slot(x) | ((x["item"] < _NUMBER) & (x["item"] == x["doc"]))))
    weight = literals * 3 + F.size("all_words")
    enough = (literals >= LEAST_LITERAL) | ((literals >= FEW_LITERAL) & (weight >= LEAST_WEIGHT))
    length, by = F.col("length"), F.col("shift")
    same = F.exists("starts", lambda at: F.slice("item_words", at, length) == F.slice("doc_words", at + by, length))
    copied = ((F.size("rich") > 0) & _replaced_alike(rich_slots)) | (_replaced_alike(slots) & (enough | same))
    counts = pairs.where(copied).groupBy("doc_id", "item_id", "item_text").agg(F.sum(F.size("starts")).alias("windows"))
    return counts.groupBy("doc_id", "item_id").agg(F.max("windows").alias("windows"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that hold passages of benchmark items, and which."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return find_contamination(documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents, unchanged, without those that hold a passage of a benchmark item."""
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
