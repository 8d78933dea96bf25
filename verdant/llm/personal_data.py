"""Personal data: identifiers of known form, and others found by their contexts.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form.  They are the seeds of a bootstrapped search: the word before an
identifier is its lexical pattern, and patterns and instances form a bipartite
graph.  In each round a pattern is worth the average of the instances seen
after it, and an unknown instance the average of the patterns it was seen
with.  Strings after a pattern of high worth, like a member number after
"phone:", are then reported as personal data too, although no form covers
them.  The seeds themselves always stay.

Everything is Spark SQL: a pattern's matches are set between markers by one
``regexp_replace``, and running lengths of the pieces give their places.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.settings import checkpointed

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
# A pattern's worth counts this many more instances, worth nothing: a few finds are no proof.
DOUBT = 2
LEAST_WORTH = 0.8

# The possessive forms and the conditions before them match exactly what the plain forms
# (``[...]+@...``, ``[0-9]+(\.[0-9]+)...``) match, but try each run of characters once.
_LOCAL, _DOMAIN = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
_FORMS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_DOMAIN}++(?:\.{_DOMAIN}++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must contain for a form to be tried at all.
_NEEDS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+"}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# Words that could be identifiers: at least one digit or at sign.  Words with digits that
# follow one another, with only a space between them, are the groups of one identifier.
_GROUP = r"[^\x20\x09-\x0D0-9@]*+[0-9][^\x20\x09-\x0D@]*+(?![^\x20\x09-\x0D])"
_WORD = r"[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"
_CODE_LIKE = rf"(?<![^\x20\x09-\x0D])(?:{_GROUP}(?:(?<![,;:.!?])\x20{_GROUP})*+|{_WORD})"
_MARK = "\x01"
# Pieces of a text that are measured together; an even number.
RUN = 256
_MATCHES = "array<struct<start:int,end:int,value:string,before:string>>"
_SPANS = "array<struct<kind:int,start:int,end:int>>"
_KNOWN = "array<struct<kind:int,start:int,end:int,value:string>>"


def _digits(s: Column) -> Column:
    return F.regexp_replace(s, "[^0-9]", "")


def _passes_luhn(number: Column) -> Column:
    """From the right, every second digit is doubled and its digits are added."""

    def value(place):
        doubled = F.substr(number, -place, F.lit(1)).cast("int") * (2 - place % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    values = F.transform(F.sequence(F.lit(1), F.length(number)), value)
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def _valid(kind: str, s: Column) -> Column:
    if kind == "ip":
        return s.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$")
    if kind == "card":
        return F.when(F.length(_digits(s)).between(16, 19), _passes_luhn(_digits(s))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(s)).between(8, 15)
    return F.lit(True)


def _valid_match(kind: str, match: Column) -> Column:
    return _valid(kind, match["value"])


def _matches(text: Column, form: str) -> Column:
    """Matches of a form from left to right: start and end in characters, value, and the text before.

    Pieces outside and inside of matches alternate.  They are measured in runs,
    as one growing list of all finds would be copied for each of them.
    """
    pieces = F.split(F.regexp_replace(text, form, f"{_MARK}$0{_MARK}"), _MARK)
    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / RUN)), lambda i: F.slice(pieces, (i * RUN + 1).cast("int"), RUN))
    empty = F.array().cast(_MATCHES)

    def length(run):
        return F.aggregate(run, F.lit(0), lambda n, piece: n + F.length(piece))

    def step(s, piece):
        end = s["at"] + F.length(piece)
        match = F.struct(s["at"].alias("start"), end.alias("end"), piece.alias("value"), s["before"].alias("before"))
        return F.struct(
            end.alias("at"),
            (~s["inside"]).alias("inside"),
            F.when(s["inside"], "").otherwise(piece).alias("before"),
            F.when(s["inside"], F.concat(s["found"], F.array(match))).otherwise(s["found"]).alias("found"),
        )

    def found_in(run, at):
        # a run holds an even number of pieces, so each begins outside of a match
        begin = F.struct(at.alias("at"), F.lit(False).alias("inside"), F.lit("").alias("before"), empty.alias("found"))
        return F.aggregate(run, begin, step, lambda s: s["found"])

    def next_run(s, run):
        return F.struct((s["at"] + length(run)).alias("at"), F.concat(s["found"], F.array(found_in(run, s["at"]))).alias("found"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_MATCHES}>").alias("found"))
    return F.flatten(F.aggregate(runs, begin, next_run, lambda s: s["found"]))


def _span(number: int, match: Column) -> Column:
    return F.struct(F.lit(number).alias("kind"), match["start"], match["end"], match["value"])


def _known(text: Column) -> Column:
    """All valid matches of the known forms: kind number, start, end, value."""
    found = []
    for number, kind in enumerate(KINDS):
        valid = F.filter(_matches(text, _FORMS[kind]), partial(_valid_match, kind))
        spans = F.transform(valid, partial(_span, number))
        found.append(F.when(text.rlike(_NEEDS[kind]), spans).otherwise(F.array().cast(_KNOWN)))
    return F.concat(*found)


def _learnt_patterns(mentions: DataFrame) -> DataFrame:
    """Patterns worth trusting: (``pattern``, ``kind``), from (``pattern``, ``instance``, ``kind``) with
    kind NULL where no form covers the instance."""
    edges = checkpointed(mentions.groupBy("pattern", "instance").agg(F.min("kind").alias("kind")))
    seeds = edges.where("kind is not null").select("instance", "kind", F.lit(1.0).alias("worth")).distinct()
    instances = edges.groupBy("pattern").agg(F.count("*").alias("n"))
    patterns = edges.where("kind is null").groupBy("instance").agg(F.count("*").alias("n"))
    links, unknown, worth = edges.select("pattern", "instance"), edges.where("kind is null").select("pattern", "instance"), seeds
    for turn in range(ROUNDS):
        by_pattern = links.join(worth, "instance").groupBy("pattern", "kind").agg(F.sum("worth").alias("worth"))
        by_pattern = by_pattern.join(instances, "pattern").withColumn("worth", F.col("worth") / (F.col("n") + DOUBT))
        if turn < ROUNDS - 1:
            guessed = unknown.join(by_pattern.drop("n"), "pattern").groupBy("instance", "kind").agg(F.sum("worth").alias("worth"))
            guessed = guessed.join(patterns, "instance").select("instance", "kind", F.col("worth") / F.col("n"))
            worth = seeds.unionAll(guessed)
    return by_pattern.where(F.col("worth") >= LEAST_WORTH).select("pattern", "kind")


def with_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id`` and ``spans``, an array of kind, start and end (in characters, end exclusive).

    Kinds 0 to 3 are the known forms in the order of ``KINDS``; 4 to 7 are
    strings that contexts of those kinds revealed.  They are ordered by kind,
    then start.  NULL and empty texts have none; repeated rows stay.
    """
    # the mark stands in no identifier, so in texts that contain it another control character does as well
    text = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), _MARK, "\x02")
    codes = F.when(text.rlike("[0-9@]"), _matches(text, _CODE_LIKE))
    # read backwards, so that the nearest word is found without a search through all before it
    nearest = r"^[\x20\x09-\x0D]++([^\x20\x09-\x0D]++)"
    mentions = F.transform(
        codes,
        lambda m: F.struct(
            F.lower(F.reverse(F.regexp_extract(F.reverse(m["before"]), nearest, 1))).alias("pattern"),
            F.regexp_replace(m["value"], "[^A-Za-z0-9@]+$", "").alias("instance"),
            m["start"].alias("start"),
        ),
    )
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", _known(text).alias("known"), mentions.alias("mentions")
    )
    rows = checkpointed(rows)
    each = rows.where("size(mentions) > 0").select("row", "known", F.explode("mentions").alias("m")).select("row", "known", "m.*")
    # groups end where a known identifier begins in a later one
    space, stop = F.instr("instance", " "), F.col("start") + F.length("instance")
    later = F.filter("known", lambda s: (space > 0) & (s["start"] >= F.col("start") + space) & (s["start"] < stop))
    length = F.coalesce(F.array_min(F.transform(later, lambda s: s["start"])) - F.col("start"), F.length("instance"))
    each = each.withColumn("instance", F.regexp_replace(F.left("instance", length), "[^A-Za-z0-9@]+$", ""))
    each = each.withColumn("end", F.col("start") + F.length("instance")).where("pattern <> '' and instance <> ''")
    covering = F.filter("known", lambda s: (s["start"] < F.col("end")) & (F.col("start") < s["end"]))
    each = each.withColumn("cover", F.get(covering, F.lit(0))).drop("known")
    # a part of a known identifier stands for the whole
    each = each.withColumns({"kind": F.col("cover.kind"), "instance": F.coalesce("cover.value", "instance")})
    trusted = _learnt_patterns(each.select("pattern", "instance", "kind"))
    found = each.where("kind is null").drop("kind").join(trusted, "pattern")
    span = F.struct((F.col("kind") + len(KINDS)).alias("kind"), "start", "end")
    # the strings of one document, which is already held in one row
    found = found.groupBy("row").agg(F.collect_list(span).alias("found"))
    known = F.transform("known", lambda s: F.struct(s["kind"], s["start"], s["end"]))
    spans = F.array_sort(F.concat(known, F.coalesce("found", F.array().cast(_SPANS))))
    return rows.join(found, "row", "left").select("doc_id", spans.alias("spans"))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: identifiers of each known form, a digest of their places, and all spans."""
    found = with_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    names = F.array(*[F.lit(k) for k in KINDS], *[F.lit(f"context_{k}") for k in KINDS])

    def joined(spans: Column) -> Column:
        named = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
        return F.array_join(named, ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    return found.select(
        "doc_id",
        *[(F.size(kinds) - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{k}") for n, k in enumerate(KINDS)],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] < len(KINDS))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
