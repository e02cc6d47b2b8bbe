"""Personal data in texts: fixed patterns, and terms that give protected values away.

Mail addresses, network addresses, card and phone numbers are found by pattern. A value
stays guessable if words that only occur with it remain, such as a name that always stands
beside one phone number. How much a term t tells about a value e is measured on the corpus:
pointwise mutual information log(N n(t,e) / (n(t) n(e))) as a share of the information
log(N / n(e)) that e itself has. Terms over a threshold are removed wherever they occur.

Everything here is built from column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import fix, read_corpus, whole

#: Only the start of a run of characters, or the end of the match before, can start a match;
#: saying so keeps the search linear in long runs. Possessive groups need no stack.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
SPANS = "array<struct<kind:string,start:int,end:int>>"
PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
WORD_EDGE = r"[\s\p{Punct}]+"
#: Words that can be names: with a letter, and not of one to three small letters only.
NAME = r"^(?!\p{Ll}{1,3}$)(?=.*\p{L})[\p{L}\p{N}]+$"


def _luhn(digits: Column) -> Column:
    """Whether the last digit checks the others: from the right, every second digit counts double."""
    def worth(digit: Column, place: Column) -> Column:
        value = digit.cast("int") * (1 + place % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    total = F.aggregate(F.transform(F.split(F.reverse(digits), ""), worth), F.lit(0), lambda a, x: a + x)
    return total % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{PART}\.{PART}\.{PART}\.{PART}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _located(text: Column, matches: Column, pattern: str | Column, kind: str) -> Column:
    """Spans of all matches of a pattern, from the lengths of the texts between them."""
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    sizes = F.transform(matches, F.char_length)
    steps = F.zip_with(F.slice(gaps, 1, F.size(matches)), sizes, lambda gap, size: F.struct(gap.alias("gap"), size.alias("size")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(acc: Column, x: Column) -> Column:
        first = acc["at"] + x["gap"]
        span = F.struct(F.lit(kind).alias("kind"), first.alias("start"), (first + x["size"]).alias("end"))
        return F.struct((first + x["size"]).alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    return F.aggregate(steps, start, step, lambda acc: acc["spans"])


def pattern_spans(text: str | Column) -> Column:
    """Spans of the fixed patterns in a whole text: kind, start and end in code points, end exclusive.

    Of each kind the leftmost matches count that don't overlap; matches that are no valid
    address or number are dropped. Kinds may overlap. Ordered by kind, then start.
    """
    text, found = whole(text), []
    for kind, pattern in PATTERNS.items():
        matches = F.regexp_extract_all(text, F.lit(pattern), 0)
        spans = F.zip_with(matches, _located(text, matches, pattern, kind), lambda m, s: F.when(_valid(kind, m), s))
        spans = F.filter(spans, lambda s: s.isNotNull())
        found.append(F.when(F.exists(matches, lambda m: _valid(kind, m)), spans).otherwise(F.array().cast(SPANS)))
    return F.concat(*found)


def _names(text: Column) -> Column:
    """The different words of a text that can be names, in small letters."""
    return F.array_distinct(F.transform(F.filter(F.split(text, WORD_EDGE), lambda w: w.rlike(NAME)), F.lower))


def disclosing_terms(docs: DataFrame, text: str = "text", spans: str = "spans", threshold: float = 0.8,
                     support: int = 3, near: int = 48) -> tuple[DataFrame, DataFrame]:
    """Terms that reveal a protected value, and the texts they are in.

    ``docs`` has texts with their pattern spans. Terms are words anywhere in a text with a
    value, also short ones and ones with digits, but not short words in small letters. A term
    must occur with the value in ``support`` different surroundings, and these must be half of
    all its places with that value, so that copies of one passage prove nothing. Surroundings
    are the ``near`` characters around the value for the words in them; for all words of a
    text they are its pair of words with the least hash, which near copies mostly share. Equal texts count once. Gives ``(term, disclosure)`` and ``(node, terms)``,
    where ``node`` is the 64-bit hash of a text.
    """
    value = whole(text)
    found = docs.where(F.size(spans) > 0).select(value.alias("t"), F.explode(spans).alias("s"))
    found = found.withColumn("node", F.xxhash64("t"))
    left = F.substring("t", F.greatest(F.lit(1), F.col("s.start") + 1 - near), F.least(F.lit(near), F.col("s.start")))
    right = F.substring("t", F.col("s.end") + 1, F.lit(near))
    around = F.concat_ws(" ", left, right)
    words = _names(around)
    entity = F.xxhash64(F.substring("t", F.col("s.start") + 1, F.col("s.end") - F.col("s.start")))
    spots = found.select("node", F.col("s.start").alias("start"), entity.alias("entity"), F.xxhash64(around).alias("around"), words.alias("words"))
    spots = spots.dropDuplicates(["node", "start", "entity"])
    places = spots.select("entity", "around", F.explode("words").alias("term"))
    often = spots.groupBy("entity").agg(F.countDistinct("node").alias("n")).where(F.col("n") >= support).select("entity")
    inner = F.split(F.regexp_replace("t", PATTERNS["email"], " "), WORD_EDGE)
    pairs = F.zip_with(inner, F.slice(inner, 2, F.size(inner)), lambda a, b: F.xxhash64(a, b))
    wide = found.select("node", "t", entity.alias("entity")).join(often, "entity", "left_semi")
    wide = wide.select("node", "entity", F.array_min(pairs).alias("around"), _names(F.array_join(inner, " ")).alias("words"))
    wide = fix(wide.dropDuplicates(["node", "entity"]), "disclosure-texts-with-values")

    def candidates(places: DataFrame, spots: DataFrame) -> DataFrame:
        found = places.groupBy("entity", "term").agg(F.countDistinct("around").alias("n"), F.count("*").alias("places"))
        found = found.where((F.col("n") >= support) & (2 * F.col("n") >= F.col("places")))
        return found.join(spots.groupBy("entity").agg(F.countDistinct("around").alias("n_entity")), "entity")

    together = candidates(places, spots).union(candidates(wide.select("entity", "around", F.explode("words").alias("term")), wide))
    together = fix(together, "disclosure-pairs")

    present = docs.select(F.xxhash64(value).alias("node"), F.explode(F.array_distinct(F.split(F.lower(value), WORD_EDGE))).alias("term"))
    present = fix(present.join(together.select("term").distinct(), "term", "left_semi").distinct(), "disclosure-places")
    by_term = present.groupBy("term").agg(F.count("*").alias("n_term"))
    total = float(max(2, docs.select(F.xxhash64(value)).distinct().count()))
    joined = together.join(by_term, "term")
    tells = F.ln(total * F.col("n") / (F.col("n_term") * F.col("n_entity"))) / F.ln(F.greatest(F.lit(2.0), total / F.col("n_entity")))
    terms = joined.groupBy("term").agg(F.max(tells).alias("disclosure")).where(F.col("disclosure") >= threshold)
    texts = present.join(terms, "term").groupBy("node").agg(F.collect_set("term").alias("terms"))
    return terms, texts


def find_personal_data(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """The rows of ``docs`` with a column of all spans: those of the patterns, then disclosing terms.

    All other columns stay; a column named ``spans`` would be replaced. Null and empty texts
    have no spans.
    """
    marked = docs.withColumn(spans, pattern_spans(text))
    _, texts = disclosing_terms(marked.select(text, spans), text, spans)
    texts = fix(texts, "disclosure-texts").select(F.col("node").alias("_node"), F.col("terms").alias("_terms"))
    either = F.concat(F.lit(r"(?iu)(?<![^\s\p{Punct}])(?:"), F.array_join("_terms", "|"), F.lit(r")(?![^\s\p{Punct}])"))
    matches = F.regexp_extract_all(whole(text), either, 0)
    added = F.when(F.col("_terms").isNotNull(), _located(whole(text), matches, either, "term")).otherwise(F.array().cast(SPANS))
    joined = marked.withColumn("_node", F.xxhash64(whole(text))).join(texts, "_node", "left")
    return joined.withColumn(spans, F.concat(spans, added)).select(*[c for c in docs.columns if c != spans], spans)


def redact(text: str | Column, spans: str | Column) -> Column:
    """The text with each span replaced by its kind, as in ``[EMAIL]``; overlapping spans become one."""
    value, spans = (F.col(c) if isinstance(c, str) else c for c in (text, spans))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(acc: Column, s: Column) -> Column:
        fresh = F.array(F.substring(value, acc["at"] + 1, s["start"] - acc["at"]), F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when((s["start"] >= acc["at"]), F.concat(acc["parts"], fresh)).otherwise(acc["parts"]).alias("parts"))

    def rest(acc: Column) -> Column:
        return F.concat(F.array_join(acc["parts"], ""), F.substring(value, acc["at"] + 1, F.char_length(value)))

    return F.when(F.size(spans) > 0, F.aggregate(ordered, nothing, step, rest)).otherwise(value)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of personal data in every document."""
    found = find_personal_data(read_corpus(spark, root).select("doc_id", "text"))
    count = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *count, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
