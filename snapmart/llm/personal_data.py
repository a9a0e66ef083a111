"""Personal data in texts: known formats, and words that give a protected person or account away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by their
format. Around them, the words that reveal them are found from the whole corpus: a
word's information on an entity is log2(p(entity | word) / p(entity)), where
p(entity | word) is the share of the texts with the word that have it near the
entity, drawn towards p(entity) where few texts have the word. A word that gives
away almost all there is to know, -log2 p(entity), is a span of kind "term" wherever
it stands in any text, such as the name beside an address.

Everything is built from Spark's own functions. Positions count code points.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.stored import stored

_LOCAL = "A-Za-z0-9._%+-"
#: Kinds in the order in which spans with the same start are listed. Possessive quantifiers and look-behinds change no
#: match; they keep long runs from being scanned again from each of their characters.
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
_WORD = r"\p{L}[\p{L}\p{N}'-]*+"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


@dataclass(frozen=True)
class Disclosure:
    """A word within `window` characters of an entity is removed from all texts, if it gives the entity away up to at most
    `open_bits` of information. `prior` is the number of further texts with the word, but without the entity, that are
    reckoned with. None of this depends on the number of texts."""

    window: int = 60
    prior: float = 0.5
    open_bits: float = 0.75


#: Items whose results are gathered in one array before it joins the others.
_CHUNK = 256


def gathered(items: Column, made: str, step: Callable[[Column, Column], Column]) -> Column:
    """Walks over items with step(state, item), which returns struct<at, made> with perhaps one more entry in made.

    Returns the last `at`, from 0 on, and all of made, whose type is given. Appending
    copies an array, so entries are gathered in chunks: a text with very many matches
    takes little longer for each.
    """
    none = F.array().cast(f"array<{made}>")

    def walk(items: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_CHUNK))

        def add(state: Column, first: Column) -> Column:
            chunk = F.aggregate(F.slice(items, first, F.lit(_CHUNK)), F.struct(state["at"].alias("at"), none.alias("made")), step)
            return F.get(F.transform(F.array(chunk), lambda new: F.struct(new["at"].alias("at"), F.array_append(state["made"], new["made"]).alias("made"))), 0)

        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{made}>>").alias("made"))
        return F.aggregate(firsts, start, add, lambda state: F.struct(state["at"].alias("at"), F.flatten(state["made"]).alias("made")))

    # A parameter of a lambda is computed once, an expression inside it at every step.
    return F.get(F.transform(F.array(items), walk), 0)


def matches(text: Column, pattern: str, wanted: Callable[[Column], Column] | None = None) -> Column:
    """All matches, leftmost first without overlaps, or those whose value is wanted, as array<struct<start, end, value>>."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        more = F.array_append(state["made"], span)
        more = more if wanted is None else F.when(wanted(pair["value"]), more).otherwise(state["made"])
        return F.struct(end.alias("at"), more.alias("made"))

    pairs = F.arrays_zip(found.alias("value"), F.slice(gaps, 1, F.size(found)).alias("gap"))
    return gathered(pairs, "struct<start:int,end:int,value:string>", add)["made"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a number of at most 19 digits passes the Luhn check."""

    def part(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return F.when(i % 2 == 1, twice).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, i: total + part(i))
    return total % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(value)).between(14, 19), _luhn(_digits(value))).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


#: Any match of a kind holds a match of its hint, which is quick to look for.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}


def _formatted(text: Column, rank: int, kind: str) -> Column:
    spans = F.filter(matches(text, PATTERNS[kind]), lambda s: _holds(kind, s["value"]))
    spans = F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), s["value"].alias("value"))
    )
    none = F.array().cast("array<struct<start:int,rank:int,end:int,value:string>>")
    return F.when(text.rlike(_HINTS[kind]), spans).otherwise(none)


def formatted_spans(text: Column) -> Column:
    """Spans of known formats as array<struct<start, rank, end, value>>, by start and then rank, the kind's position in
    PATTERNS. Spans of different kinds may overlap."""
    return F.array_sort(F.concat(*(_formatted(text, rank, kind) for rank, kind in enumerate(PATTERNS))))


def personal_spans(documents: DataFrame, disclosure: Disclosure = Disclosure(), keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the columns named in keep, text, spans and terms for each row of documents (doc_id, text).

    spans are those of known formats (see formatted_spans), terms those of revealing
    words as array<struct<start, end>>, by start. A null text is empty and has neither.
    Repeated rows and equal texts stay and count in the corpus.
    Other columns are ignored.
    """
    documents = documents.select("doc_id", *keep, F.coalesce("text", F.lit("")).alias("text"))
    spans = documents.withColumn("spans", formatted_spans(F.col("text")))
    text_id = F.xxhash64("text")
    with_entity = stored(spans.where(F.size("spans") > 0).withColumn("text_id", text_id), "texts-with-entities")
    revealing = stored(_revealing(documents, with_entity, disclosure), "revealing-words")
    # The revealing words that each text has, near an entity or not.
    held = documents.select(text_id.alias("text_id"), F.explode(_words(F.col("text"))).alias("word")).join(revealing, "word", "left_semi")
    held = stored(held.groupBy("text_id").agg(F.collect_set("word").alias("words")), "revealing-words-of-texts")
    none = F.array().cast("array<struct<start:int,end:int>>")
    places = matches(F.col("text"), _WORD, lambda word: F.array_contains("words", F.xxhash64(F.lower(word))))
    places = F.transform(places, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))
    found = with_entity.union(spans.where(F.size("spans") == 0).withColumn("text_id", text_id)).join(held, "text_id", "left")
    return found.select("doc_id", *keep, "text", "spans", F.when(F.col("words").isNotNull(), places).otherwise(none).alias("terms"))


def _words(text: Column) -> Column:
    """Hashes of a text's different words, whatever their case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), lambda word: F.xxhash64(F.lower(word))))


def _revealing(documents: DataFrame, with_entity: DataFrame, disclosure: Disclosure) -> DataFrame:
    """Hashes (word) of the words that reveal an entity near them."""
    copies = with_entity.groupBy("text_id").agg(F.count("*").alias("copies"))
    texts = with_entity.dropDuplicates(["text_id"]).join(copies, "text_id")
    w = disclosure.window
    near = texts.select("text_id", "copies", "text", F.explode("spans").alias("s"))
    start = F.greatest(F.col("s.start") - w, F.lit(0))
    sides = F.array(
        F.struct(start.alias("at"), F.substring("text", start + 1, F.col("s.start") - start).alias("part")),
        F.struct(F.col("s.end").alias("at"), F.substring("text", F.col("s.end") + 1, F.lit(w)).alias("part")),
    )
    near = near.select("text_id", "copies", F.length("text").alias("length"), F.xxhash64("s.value").alias("entity"), F.explode(sides).alias("side"))
    near = near.select("text_id", "copies", "length", "entity", "side", F.explode(matches(F.col("side.part"), _WORD)).alias("m"))
    # A word cut by the window's edge is no whole word.
    near = near.where(
        ((F.col("m.start") > 0) | (F.col("side.at") == 0)) & ((F.col("m.end") < F.length("side.part")) | (F.col("side.at") + F.col("m.end") == F.col("length")))
    )
    near = stored(near.select("text_id", "copies", "entity", F.xxhash64(F.lower("m.value")).alias("word")).distinct(), "words-near-entities")

    together = near.groupBy("word", "entity").agg(F.sum("copies").alias("both"))
    with_word = documents.select(F.explode(_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("texts"))
    mentions = near.select("entity", "text_id", "copies").distinct().groupBy("entity").agg(F.sum("copies").alias("mentions"))
    telling = together.join(with_word, "word").join(mentions, "entity")
    # An entity that all texts mention is no news.
    known = F.col("both") / (F.col("texts") + disclosure.prior)
    return telling.where((F.col("mentions") < documents.count()) & (-F.log2(known) <= disclosure.open_bits)).select("word").distinct()


def _places(spans: Column, rank: int | None = None) -> Column:
    """start, rank and end of each span; rank names the kind of spans that don't hold it."""
    kind = lambda s: s["rank"] if rank is None else F.lit(rank)
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), kind(s).alias("rank"), s["end"].alias("end")))


def span_list(spans: Column, terms: Column | None = None) -> Column:
    """Spans as text: kind:start:end, by start and then kind (terms last), joined by commas."""
    named = _places(spans) if terms is None else F.array_sort(F.concat(_places(spans), _places(terms, len(PATTERNS))))
    kinds = F.array(*map(F.lit, (*PATTERNS, TERM)))
    return F.array_join(F.transform(named, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def without_personal_data(documents: DataFrame, disclosure: Disclosure = Disclosure(), keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the columns named in keep, and the text with each span replaced by its kind in brackets; overlapping spans become one, named after
    the first."""
    kinds = F.array(*(F.lit(f"[{kind.upper()}]") for kind in (*PATTERNS, TERM)))
    def replace(state: Column, s: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"])
        more = F.struct(s["end"].alias("at"), F.array_append(state["made"], F.concat(gap, F.get(kinds, s["rank"]))).alias("made"))
        longer = F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["made"].alias("made"))
        return F.when(s["start"] >= state["at"], more).otherwise(longer)

    spans = F.array_sort(F.concat(_places(F.col("spans")), _places(F.col("terms"), len(PATTERNS))))
    done = gathered(spans, "string", replace)
    clean = F.concat(F.array_join("done.made", ""), F.substring(F.col("text"), F.col("done.at") + 1, F.length("text")))
    found = personal_spans(documents, disclosure, keep).select("doc_id", *keep, "text", done.alias("done"))
    return found.select("doc_id", *keep, clean.alias("text"))
