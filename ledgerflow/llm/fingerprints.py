"""Text fingerprints by consistent weighted sampling, in column functions only.

The terms of a text are its pairs of neighbouring words, weighted by their number. Every
occurrence of a term (its first, second and so on) is dealt to a bin of its own, so a term has
a weight in each bin. Each bin then draws one term: Gamma-distributed numbers, the same for a
term and bin in every text, give it a rounded weight and a rank, and the lowest rank is kept.
Two texts draw the same term with the same rounded weight with a probability equal to their
generalised Jaccard similarity (sum of smaller weights over sum of larger weights), so the
share of equal bins estimates it, also where few terms make up most of a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_corpus, whole

BINS = 128
#: Documents whose texts are sorted together to find each one's neighbour.
NEIGHBOURS = 256
#: The run of the rows without a key, below that of any key.
KEYLESS = -(1 << 60)


def _uniform(seed: int, *cols: str) -> tuple[Column, Column]:
    """Two numbers between 0 and 1 from one hash of the columns."""
    drawn = F.xxhash64(*cols, F.lit(seed))
    return tuple((half + 0.5) / 2.0**32 for half in (F.shiftrightunsigned(drawn, 32), drawn.bitwiseAND(F.lit(0xFFFFFFFF))))


def _gamma(seed: int, *cols: str) -> Column:
    """A number with Gamma distribution (shape 2, scale 1) from a hash of the columns."""
    one, two = _uniform(seed, *cols)
    return -F.ln(one * two)


def text_samples(texts: DataFrame, ids: list[str], text: str = "text") -> DataFrame:
    """The samples of each whole text: ``ids`` and ``samples``, an ``array<int>`` of bin * 512 + mark.

    ``ids`` must tell the rows apart. If the rows are already partitioned by one of them, no
    data is shuffled. A null text, or one without words, has no samples.
    """
    words = F.filter(F.split(whole(text), r"\s+"), lambda w: w != "")
    pairs = texts.select(*ids, words.alias("_w")).select(*ids, F.explode_outer(
        F.zip_with("_w", F.slice("_w", 2, F.size("_w")), lambda a, b: F.xxhash64(a, b))).alias("_term"))
    counted = pairs.groupBy(*ids, "_term").agg(F.count("*").alias("_weight"))
    # A term's occurrences go to one bin after the other, from a start of its own; that gives its weight in each bin.
    turns = F.explode(F.sequence(F.lit(0), F.least(F.col("_weight"), F.lit(BINS)).cast("int") - 1)).alias("_turn")
    slot = F.when(F.col("_term").isNotNull(), (F.shiftrightunsigned("_term", 57) + F.col("_turn")) % BINS).alias("_bin")
    weighted = counted.select(*ids, "_term", "_weight", turns).select(
        *ids, "_term", slot, F.ln(F.ceil((F.col("_weight") - F.col("_turn")) / BINS)).alias("_log"))
    drawn = weighted.select(*ids, "_term", "_bin", "_log", _gamma(1, "_term", "_bin").alias("_r"),
                            _gamma(2, "_term", "_bin").alias("_c"), _uniform(3, "_term", "_bin")[0].alias("_shift"))
    drawn = drawn.withColumn("_level", F.floor(F.col("_log") / F.col("_r") + F.col("_shift")))
    rank = F.ln("_c") - F.col("_r") * (F.col("_level") - F.col("_shift") + 1)
    # Rank and mark in one number: ranks lie between -128 and 4, the last 9 bits mark term and rounded weight.
    packed = F.floor((rank + 128) * 2.0**44) * 512 + F.xxhash64("_term", "_level").bitwiseAND(F.lit(511))
    least = drawn.select(*ids, "_bin", F.when(F.col("_bin").isNotNull(), packed).alias("_s")).groupBy(*ids, "_bin").agg(F.min("_s").alias("_s"))
    code = F.col("_bin") * 512 + F.col("_s").bitwiseAND(F.lit(511))
    return least.groupBy(*ids).agg(F.sort_array(F.collect_list(code.cast("int"))).alias("samples"))


def fingerprint(drawn: Column) -> Column:
    """Samples as text, four hexadecimal digits each."""
    return F.array_join(F.transform(drawn, lambda v: F.lpad(F.hex(v), 4, "0")), "")


def likeness(one: Column, two: Column) -> Column:
    """Estimated generalised Jaccard similarity from the samples of two texts; 1 if both have none."""
    shared = F.size(F.array_intersect(one, two))
    # Samples that differ in a bin that both have are counted once.
    bins = F.size(F.array_union(F.transform(one, lambda v: F.shiftright(v, 9)), F.transform(two, lambda v: F.shiftright(v, 9))))
    return F.when(bins == 0, F.lit(1.0)).otherwise(shared / bins)


def lower_neighbours(keys: DataFrame, key: str, width: int = 1024) -> DataFrame:
    """``(key, below)``: for each distinct whole number the next lower one, for the least the highest.

    The numbers are sorted in runs of ``width``; only one number of each run is sorted as a whole.
    """
    runs = keys.select(key, F.floor(F.col(key) / width).alias("_run"))
    inner = runs.withColumn("below", F.lead(key).over(Window.partitionBy("_run").orderBy(F.desc(key))))
    order = Window.orderBy(F.desc("_run"))
    tops = runs.groupBy("_run").agg(F.max(key).alias("_top"))
    tops = tops.select("_run", F.coalesce(F.lead("_top").over(order), F.first("_top").over(order)).alias("_next"))
    return inner.join(tops, "_run").select(key, F.coalesce("below", "_next").alias("below"))


def edited_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document with the samples of its text, of an edited copy and of its neighbour.

    The neighbour is the document with the next lower key (for the lowest: the highest).
    In the edited copy the last third of the text gives way to the start of the neighbour.
    Documents are brought together by runs of keys, so whole texts move once; the last of
    each run takes its neighbour from a table with one text for each run. Rows that
    share a key follow each other in the order of their texts; so do those without a key,
    which are neighbours only of each other.
    """
    rows = docs.select(F.col(key).alias("key"), whole(text).alias("text"))
    rows = rows.withColumn("run", F.coalesce(F.floor(F.col("key") / NEIGHBOURS), F.lit(KEYLESS)))
    heads = rows.groupBy("run").agg(F.max_by("text", F.struct("key", "text")).alias("head"))
    below = lower_neighbours(rows.select("run").where(F.col("run") != KEYLESS).distinct(), "run")
    below = below.union(docs.sparkSession.range(1).select(F.lit(KEYLESS), F.lit(KEYLESS))).withColumnRenamed("run", "_of")
    heads = heads.join(below, heads["run"] == below["below"]).select(F.col("_of").alias("run"), "head")
    order = Window.partitionBy("run").orderBy(F.desc("key"), F.desc("text"))
    rows = rows.select("run", "key", "text", F.row_number().over(order).alias("place"), F.lead("text").over(order).alias("next"))
    rows = rows.join(heads, "run", "left")
    size, after = F.char_length("text"), F.coalesce("next", "head")
    cut = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - cut), F.substring(after, F.lit(1), cut))
    # The last of a run also brings its neighbour's text, whose samples are in another run.
    texts = F.when(F.col("next").isNull(), F.array("text", edited, "head")).otherwise(F.array("text", edited))
    drawn = text_samples(rows.select("run", "place", F.posexplode(texts).alias("which", "text")), ["run", "place", "which"])
    drawn = drawn.groupBy("run", "place").agg(F.map_from_entries(F.collect_list(F.struct("which", "samples"))).alias("of"))
    following = F.lead(F.col("of")[0]).over(Window.partitionBy("run").orderBy("place"))
    drawn = drawn.select("run", "place", F.col("of")[0].alias("samples"), F.col("of")[1].alias("edited_samples"),
                         F.coalesce(following, F.col("of")[2]).alias("next_samples"))
    about = rows.select("run", "place", F.col("key").alias(key), size.cast("long").alias("n_chars"),
                        F.sha2(F.encode(edited, "UTF-8"), 256).alias("edited_sha256"))
    return about.join(drawn, ["run", "place"]).drop("run", "place")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its edited copy, and how alike they are."""
    return edited_copies(read_corpus(spark, root)).select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprint(F.col("samples")).alias("fingerprint"), fingerprint(F.col("edited_samples")).alias("edited_fingerprint"),
        likeness(F.col("samples"), F.col("edited_samples")).alias("near_edited"),
        likeness(F.col("samples"), F.col("next_samples")).alias("near_next"))
