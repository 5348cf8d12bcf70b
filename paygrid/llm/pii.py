"""Personal data in texts, and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
Removing them is not enough if other words of a text still tell whose they were.
So the corpus is asked how much a word reveals: if at least half of the
documents with a word also hold one particular address or number (at most
one bit is left to guess), and the two occur together in more than one wording,
the word is marked in every document that has it.  It does not matter how far
from the address or number it stands.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrid.sources.staging import stage

# Quantifiers are possessive where nothing that follows could match what they
# took: long runs of digits or letters are then read once.  A match begins at
# the start of a run, or where the match before it ended.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:(?<![0-9])|\G)[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
MOST_BITS = 1.0  # left to guess about the entity once a word is known
LEAST_WORDINGS = 2  # different texts that have both; copies of one text tell nothing new

_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$")
    if kind == "card":
        return F.length(value).between(14, 37) & F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _matches(text: Column, kind: str, pattern: Column) -> Column:
    """Spans of all matches: the texts between the matches tell where they are."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    pairs = F.arrays_zip(F.split(text, pattern, F.lit(-1)).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.char_length(pair["gap"])
        end = begin + F.coalesce(F.char_length(pair["value"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), pair["value"].alias("value"))
        found = F.when(pair["value"].isNotNull() & _valid(kind, pair["value"]), F.concat(state["spans"], F.array(span)))
        return F.struct(end.alias("at"), F.coalesce(found, state["spans"]).cast(_SPANS).alias("spans"))

    return F.aggregate(pairs, start, step)["spans"]


def _pattern_spans(text: Column) -> Column:
    """Spans of the four patterns by start, then kind; null if there are none."""
    none = F.array().cast(_SPANS)
    needs = {"email": text.contains("@"), "phone": text.contains("+"), "ip": text.rlike(r"[0-9]\.[0-9]"),
             "card": text.rlike("[0-9](?:[ -]?+[0-9]){13}")}
    return F.sort_array(F.concat(*[F.when(needs[kind], _matches(text, kind, F.lit(pattern))).otherwise(none)
                                   for kind, pattern in PATTERNS.items()]))


def _words(text: Column) -> Column:
    """All words in lower case, except those inside e-mail addresses."""
    rest = F.when(text.contains("@"), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    return F.filter(F.split(F.lower(rest), "[^\\p{L}]+"), lambda word: word != "")


def _described(marked: DataFrame) -> DataFrame:
    """(row, wording, words, entities) of each text: its different words and
    the different addresses and numbers in it."""
    entities = F.transform("spans", lambda s: F.xxhash64(s["kind"], F.lower(F.regexp_replace(s["value"], "[ ().-]", ""))))
    return marked.where("text IS NOT NULL").select("_row", _words(F.col("text")).alias("words"), entities.alias("entities")).select(
        F.col("_row").alias("row"), F.xxhash64("words").alias("wording"), F.array_distinct("words").alias("words"),
        F.array_distinct("entities").alias("entities"))


def _few_bits(together: str) -> Column:
    return -F.log2(F.col(together) / F.col("all")) <= MOST_BITS


def _revealing(described: DataFrame) -> DataFrame:
    """The terms that give an entity away.

    Only terms that are telling about entities at large can be telling about
    one of them, and only entities in several wordings count, so all other
    terms and entities are left out before the two are brought together.
    """
    holders = described.where(F.size("entities") > 0)
    known = described.select(F.explode("words").alias("term"), (F.size("entities") > 0).cast("long").alias("held"))
    known = known.groupBy("term").agg(F.count("*").alias("all"), F.sum("held").alias("held"))
    likely = known.where((F.col("held") >= LEAST_WORDINGS) & _few_bits("held")).select("term", "all")
    entities = holders.select("row", "wording", F.explode("entities").alias("entity"))
    several = entities.groupBy("entity").agg(F.min("wording").alias("x"), F.max("wording").alias("y")).where("x <> y")
    entities = entities.join(several.select("entity"), "entity", "left_semi").distinct()
    terms = holders.select("row", F.explode("words").alias("term")).join(likely, "term")
    together = entities.join(terms, "row").groupBy("entity", "term", "all", "wording").agg(
        F.count("*").alias("docs")).groupBy("entity", "term", "all").agg(
        F.sum("docs").alias("together"), F.count("*").alias("wordings"))
    return together.where((F.col("wordings") >= LEAST_WORDINGS) & _few_bits("together")).select("term").distinct()


def mark_personal_data(docs: DataFrame) -> DataFrame:
    """Adds ``spans`` to every row of ``docs`` (doc_id, text): an array of
    (start, kind, end, value) in characters, by start and then by kind, where
    ``KINDS[kind]`` is email, ip, card, phone or term.

    Null and empty texts have no spans.  All other columns are kept, except
    one named spans, which is replaced.  Every row counts as a document, also
    one that repeats a doc_id or has none.
    """
    docs = docs.drop("spans")
    none = F.array().cast(_SPANS)
    marked = docs.withColumn("spans", F.coalesce(_pattern_spans(F.col("text")), none)).withColumn(
        "_row", F.xxhash64("doc_id", "text"))
    described = stage(_described(marked), "document-words")
    revealing = stage(_revealing(described), "revealing-terms")
    terms = described.select(F.col("row").alias("_row"), F.explode("words").alias("term")).join(
        revealing, "term", "left_semi").groupBy("_row").agg(F.array_sort(F.collect_set("term")).alias("_terms"))
    pattern = F.concat(F.lit("(?iu)(?<!\\p{L})(?:"), F.array_join("_terms", "|"), F.lit(")(?!\\p{L})"))
    more = F.when(F.col("_terms").isNotNull(), _matches(F.col("text"), "term", pattern)).otherwise(none)
    return marked.join(stage(terms, "document-terms"), "_row", "left").withColumn(
        "spans", F.sort_array(F.concat("spans", more))).select(*docs.columns, "spans")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets.  Of spans that
    overlap, the first is replaced and the rest of the others removed."""
    names = F.array(*[F.lit(f"[{kind}]") for kind in KINDS])

    def step(state: Column, span: Column) -> Column:
        new = span["start"] >= state["at"]
        gap = F.substr(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(new, F.concat(state["out"], gap, names[span["kind"]])).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate(spans, start, step, lambda state: F.concat(state["out"], F.substr(text, state["at"] + 1)))
    return F.when(F.size(spans) > 0, done).otherwise(text)
