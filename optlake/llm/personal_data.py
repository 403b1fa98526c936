"""Personal data in texts, with information-theoretic sanitisation, in DataFrame functions alone.

Patterns find e-mail and IP addresses, card numbers and phone numbers: the protected entities.
Other words of a text can give an entity away too. How strongly they do is estimated from the
corpus: the pointwise mutual information of a word and an entity over the distinct texts, as a part
of the entity's own information.
Words beyond a threshold become spans of their own, to be generalised or removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optlake.llm.storage import saved

LOCAL = "A-Za-z0-9._%+-"
# A match that starts inside a run of its first characters would start earlier, unless the match
# before ended there; saying so keeps the search linear on very long runs.
PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A character without which a text holds no match of the kind.
NEEDED = {"email": "@", "ip": ".", "phone": "+"}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

TERM = r"(?<!\p{L})\p{L}{3,}+"
# Part of an entity's information from which a word is generalised, and removed.
GENERALISE, REMOVE = 0.8, 0.95
# Distinct texts that must hold both a word and an entity. A single text would make every rare word
# in it disclosing, so there the word must stand beside the entity in as many different surroundings.
EVIDENCE = 2
# Characters on either side of an entity that make up its surroundings.
REACH = 60

# Matches whose places are added up in one array.
GROUP = 200
SPAN = "array<struct<start: int, end: int, value: string>>"


def located(text: Column, pattern: str, wanted: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """(start, end, value) of every match whose value is wanted, in code points, end exclusive."""
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.slice(between, F.lit(1), F.size(matches)).alias("gap"), matches.alias("value"))

    def walk(part: Column, at: Column) -> Column:
        return F.aggregate(part, F.struct(at.alias("at"), F.array().cast(SPAN).alias("found")), lambda a, m: F.struct(
            (a["at"] + F.length(m["gap"]) + F.length(m["value"])).alias("at"),
            F.when(wanted(m["value"]), F.concat(a["found"], F.array(F.struct(
                (a["at"] + F.length(m["gap"])).alias("start"),
                (a["at"] + F.length(m["gap"]) + F.length(m["value"])).alias("end"),
                m["value"].alias("value"))))).otherwise(a["found"]).alias("found")))

    # Each step copies the array it adds to, so matches are walked in groups, each with its own array.
    # The transforms of a single value keep it from being computed anew for every group.
    def by_group(parts: Column) -> Column:
        return F.flatten(F.aggregate(
            F.sequence(F.lit(1), F.greatest(F.size(parts), F.lit(1)), F.lit(GROUP)),
            F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found")),
            lambda a, first: F.transform(F.array(walk(F.slice(parts, first, F.lit(GROUP)), a["at"])), lambda g: F.struct(
                g["at"].alias("at"), F.concat(a["found"], F.array(g["found"])).alias("found")))[0])["found"])

    return F.transform(F.array(parts), by_group)[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: every second digit from the right counts double."""
    def worth(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(places, F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    count = F.length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        "card": F.when(count.between(13, 19), _luhn(_digits(value))).otherwise(False),
        "phone": count.between(9, 15),
    }[kind]


def _of_kind(text: Column, kind: str) -> Column:
    here = text.contains(NEEDED[kind]) if kind in NEEDED else text.rlike("[0-9][ -]?[0-9]")
    found = F.when(here, located(text, PATTERNS[kind])).otherwise(F.array().cast(SPAN))
    return F.transform(F.filter(found, lambda s: _valid(kind, s["value"])), lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))


def entities(text: Column) -> Column:
    """All (kind, start, end, value) of a text, by kind and then start."""
    return F.concat(*(_of_kind(text, kind) for kind in PATTERNS))


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def _disclosing(held: DataFrame, spread: DataFrame, total: DataFrame) -> DataFrame:
    """(version, term, disclosure) of the words that give away an entity of their text.

    ``held`` has the distinct texts with entities, ``spread`` the number of texts with each word.
    Entities that stand in the same texts share every count, so they are counted as one group.
    """
    named = lambda e: (e["kind"].alias("kind"), F.lower(e["value"]).alias("entity"))
    before = lambda e: F.greatest(e["start"] - REACH, F.lit(0))
    standing = held.select("version", F.inline(F.array_distinct(F.transform("entities", lambda e: F.struct(*named(e))))))
    groups = standing.groupBy("kind", "entity").agg(F.count("*").alias("places"), F.bit_xor("version").alias("group"))
    of_text = (standing.join(groups.where(F.col("places") >= EVIDENCE), ["kind", "entity"])
               .groupBy("version").agg(F.collect_set(F.struct("places", "group")).alias("groups")))
    together = (held.join(of_text, "version").select("version", "groups", F.explode(_words(F.col("text"))).alias("term"))
                .select("version", "term", F.inline("groups")).withColumns({"texts": F.lit(1), "evidence": F.lit(1)}))
    around = F.array_distinct(F.transform("entities", lambda e: F.struct(
        *named(e), F.substring("text", before(e) + 1, e["end"] - before(e) + REACH).alias("around"))))
    beside = (held.select("version", F.inline(around))
              .select("version", "kind", "entity", F.explode(_words(F.col("around"))).alias("term"))
              .groupBy("version", "kind", "entity", "term").agg(F.count("*").cast("int").alias("evidence"))
              .where(F.col("evidence") >= EVIDENCE).join(groups, ["kind", "entity"])
              .select("version", "term", "places", "group", F.lit(0).alias("texts"), "evidence"))
    pairs, pair = together.unionByName(beside), ["places", "group", "term"]
    both = (pairs.groupBy(*pair).agg(F.greatest(F.sum("texts"), F.lit(1)).alias("n_both"), F.sum("evidence").alias("evidence"))
            .where(F.col("evidence") >= EVIDENCE))
    # An entity that stands in every text carries no information that a word could give away.
    risk = (both.join(spread, "term").join(F.broadcast(total)).where("places < n")
            .withColumn("disclosure", F.least(F.lit(1.0), F.ln(F.col("n") * F.col("n_both") / (F.col("places") * F.col("n_term")))
                                              / F.ln(F.col("n") / F.col("places"))))
            .where(F.col("disclosure") >= GENERALISE).select(*pair, "disclosure"))
    return pairs.join(risk, pair).groupBy("version", "term").agg(F.max("disclosure").alias("disclosure"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, entities, terms) of every row.

    ``entities`` holds (kind, start, end, value), ``terms`` the (start, end, disclosure) of
    words anywhere in the text that give an entity away; disclosure runs from GENERALISE to 1.
    Both are empty for empty and null texts. All counts are of distinct texts, so exact copies
    change nothing; near copies count as texts of their own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    version = F.xxhash64("text").alias("version")
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    found = saved(texts.select("id", "text", entities(F.col("text")).alias("entities")).select(
        "id", version, "entities", F.when(F.size("entities") > 0, F.col("text")).alias("text")))
    spread = (texts.select(version, F.array_join(_words(F.col("text")), " ").alias("words")).dropDuplicates(["version"])
              .select(F.explode(F.split("words", " ")).alias("term")).groupBy("term").agg(F.count("*").alias("n_term")))
    total = found.select("version").distinct().agg(F.count("*").alias("n"))
    held = found.where("text is not null").dropDuplicates(["version"]).select("version", "text", "entities")

    told = _disclosing(held, spread, total).groupBy("version").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "disclosure"))).alias("told"))
    spans = F.filter(located(F.col("text"), TERM, lambda word: F.map_contains_key("told", F.lower(word))),
                     lambda t: ~F.exists("entities", lambda e: (e["start"] < t["end"]) & (t["start"] < e["end"])))
    terms = held.join(told, "version").select("version", F.transform(spans, lambda t: F.struct(
        t["start"].alias("start"), t["end"].alias("end"), F.col("told")[F.lower(t["value"])].alias("disclosure"))).alias("terms"))
    none = F.array().cast("array<struct<start: int, end: int, disclosure: double>>")
    return found.select("id", "version", "entities").join(terms, "version", "left").select(
        F.col("id").alias(id_col), "entities", F.coalesce("terms", none).alias("terms"))


def sanitised(text: Column, entities: Column, terms: Column) -> Column:
    """The text with entities replaced by their kind, strongly disclosing words removed and weaker
    ones generalised. Overlapping spans are replaced by the first."""
    spans = F.array_sort(F.concat(
        F.transform(entities, lambda e: F.struct(
            e["start"].alias("start"), e["end"].alias("end"), F.concat(F.lit("<"), e["kind"], F.lit(">")).alias("mask"))),
        F.transform(terms, lambda t: F.struct(
            t["start"].alias("start"), t["end"].alias("end"),
            F.when(t["disclosure"] >= REMOVE, "").otherwise("<word>").alias("mask")))))
    done = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda a, s: F.when(s["start"] < a["at"], a).otherwise(F.struct(
            s["end"].alias("at"),
            F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), s["mask"]).alias("out"))))
    return F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
