"""Personal data in texts: fixed patterns, and words that give protected values away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Each value found is a
protected entity. A word of the same text may identify it just as well: how strongly is estimated from the whole
corpus as the pointwise mutual information of word and entity, relative to the information in the entity
itself. All mentions of words that reach the disclosure threshold become spans of kind ``term``. Redaction replaces
patterns by their kind and removes such words.

Everything is built from SQL functions. Patterns use possessive repeats and start only where a run starts, so
they take linear time and constant stack on any text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kmpost.session import scratch_dir

KINDS = ("email", "ip", "card", "phone")
TERM = len(KINDS)
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Scripts written without spaces, in which each character counts as a word.
SPACELESS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
LETTER = rf"[\p{{L}}\p{{M}}&&[^{SPACELESS}]]"
WORD = rf"{LETTER}++|[{SPACELESS}&&[\p{{L}}\p{{M}}]]"
#: Pieces of a text: up to 256 characters and the rest of the word they end in.
PIECE = rf"(?s).{{1,256}}{LETTER}*+"
#: Share of an entity's information that a word may give away.
DISCLOSURE = 0.9


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right counts double (less 9 if above 9); the sum ends in 0."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        (d.cast("int") * 2) % 10 + F.floor(d.cast("int") * 2 / 10).cast("int")))
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str) -> Callable[[Column], Column]:
    """The further test that a match of this kind must pass, on a span."""
    if kind == "ip":
        return lambda span: span["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return lambda span: F.when(F.length(_digits(span["value"])).between(12, 19),
                                   _passes_luhn(_digits(span["value"]))).otherwise(False)
    if kind == "phone":
        return lambda span: F.length(_digits(span["value"])).between(9, 15)
    return lambda span: F.lit(True)


def _spans(text: Column, found: Column, pattern: Column, kind: int) -> Column:
    """The matches ``found`` as structs (start, kind, end, value); what lies between them gives their places."""
    empty = F.expr("cast(array() as array<struct<start: int, kind: int, end: int, value: string>>)")
    pieces = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("gap"), found.alias("value"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["value"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    placed = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda state: state["spans"])
    return F.when(F.size(found) > 0, placed).otherwise(empty)


def find_patterns(texts: DataFrame) -> DataFrame:
    """Adds ``base``: the valid pattern matches of ``text`` as structs (start, kind, end, value), in order.

    Matches of a kind are leftmost and do not overlap; those of different kinds may. Positions count code points.
    """
    text = F.coalesce("text", F.lit(""))
    none = F.expr("cast(array() as array<string>)")
    patterns = dict(zip(KINDS, (EMAIL, IP, CARD, PHONE), strict=True))
    signs = {"email": "@", "phone": "+"}
    every = {kind: F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) for kind, pattern in patterns.items()}
    found = {kind: F.when(F.contains(text, F.lit(signs[kind])), m).otherwise(none) if kind in signs else m
             for kind, m in every.items()}
    matched = texts.select("*", F.struct(*[m.alias(k) for k, m in found.items()]).alias("found"))
    spans = [F.filter(_spans(text, F.col("found")[kind], F.lit(patterns[kind]), i), _valid(kind))
             for i, kind in enumerate(KINDS)]
    return matched.withColumn("base", F.array_sort(F.concat(*spans))).drop("found")


def _text_key(text: Column) -> Column:
    """Stands for a text; copies have the same."""
    return F.struct(F.xxhash64(text), F.hash(text), F.length(text)).cast("string")


def disclosing_terms(spark: SparkSession, docs: DataFrame, found: DataFrame) -> DataFrame:
    """(text_key, term): words that disclose an entity of the same text, for texts of ``found`` (text, text_key, base).

    Word and entity may stand anywhere in a text. Counts are of different texts of ``docs`` (text), however many copies
    there are. A word counts as if one more text held it without the entity: a single meeting proves little in a small
    corpus and much in a large one, so entities of one text are protected too.
    """
    folder = scratch_dir(spark, "disclosing-terms")
    term = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))).alias("term")
    texts = docs.select(_text_key(F.col("text"))).distinct().count()
    values = found.select("text_key", F.explode(F.array_distinct(F.transform("base", lambda s: s["value"]))).alias("entity"))
    # Words meet all entities of a single text equally often, so one of these stands for all.
    entity = F.when(F.col("with_entity") == 1, F.col("text_key")).otherwise(F.col("entity")).alias("entity")
    (values.join(values.groupBy("entity").agg(F.count("*").alias("with_entity")), "entity")
     .select("text_key", entity, "with_entity").distinct().write.parquet(f"{folder}/entities"))
    entities = spark.read.parquet(f"{folder}/entities")
    most = entities.agg(F.max("with_entity")).first()[0] or 1

    def telling(both: Column, with_entity: Column) -> Column:
        information = F.log(F.lit(texts) / with_entity)
        shared = F.log(F.lit(texts) * both / (with_entity * (F.col("with_term") + 1)))
        return (information > 0) & (shared >= F.lit(DISCLOSURE) * information)

    # A word that is too frequent even if it met the entity in all its texts is left out before words meet entities.
    different = docs.select(_text_key(F.col("text")).alias("text_key"), "text").dropDuplicates(["text_key"])
    frequency = (different.select(term).groupBy("term").agg(F.count("*").alias("with_term"))
                 .filter(F.col("with_term") <= most**DISCLOSURE * max(texts, 1)**(1 - DISCLOSURE)))
    (found.select("text_key", term).join(frequency, "term").join(entities, "text_key")
     .filter(telling(F.col("with_entity"), F.col("with_entity"))).write.parquet(f"{folder}/together"))
    together = spark.read.parquet(f"{folder}/together")
    disclosing = (together.groupBy("entity", "term", "with_entity", "with_term").agg(F.count("*").alias("both"))
                  .filter(telling(F.col("both"), F.col("with_entity"))).select("entity", "term"))
    return together.join(disclosing, ["entity", "term"], "left_semi").select("text_key", "term").distinct()


def _mentions(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """(text_key, word): every place in ``texts`` (text_key, text) of a word that ``terms`` (text_key, term) names for it.

    Texts are read piece by piece and words meet terms in a join, so the work grows with the length of a text.
    """
    pieces = texts.join(terms.select("text_key").distinct(), "text_key", "left_semi").select(
        "text_key", F.posexplode(F.regexp_extract_all("text", F.lit(PIECE), F.lit(0))).alias("number", "piece"))
    before = Window.partitionBy("text_key").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    placed = pieces.withColumn("before", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)).cast("int"))
    words = placed.select("text_key", "before", F.explode(_spans(
        F.col("piece"), F.regexp_extract_all("piece", F.lit(WORD), F.lit(0)), F.lit(WORD), TERM)).alias("word"))
    moved = F.struct((F.col("word.start") + F.col("before")).alias("start"), F.col("word.kind").alias("kind"),
                     (F.col("word.end") + F.col("before")).alias("end"), F.col("word.value").alias("value"))
    return (words.select("text_key", moved.alias("word"), F.lower("word.value").alias("term"))
            .join(terms, ["text_key", "term"]).select("text_key", "word"))


def find_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, text_key, base and spans.

    ``base`` holds the pattern matches, ``spans`` these and every mention of words that disclose them, as structs
    (start, kind, end, value) in order of start and kind. Null texts count as empty; other columns are ignored.
    """
    folder = scratch_dir(spark, "personal-data")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    find_patterns(texts).select("doc_id", _text_key(F.col("text")).alias("text_key"), "base",
                                F.when(F.size("base") > 0, F.col("text")).alias("text")).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    holding = found.filter("text is not null").dropDuplicates(["text_key"])
    disclosing_terms(spark, texts, holding).write.parquet(f"{folder}/terms")
    words = (_mentions(holding, spark.read.parquet(f"{folder}/terms")).groupBy("text_key").agg(F.collect_list("word").alias("words"))
             .join(holding.select("text_key", "base"), "text_key"))
    apart = F.filter("words", lambda w: ~F.exists("base", lambda b: (w["start"] < b["end"]) & (w["end"] > b["start"])))
    words = words.select("text_key", apart.alias("words"))
    return found.drop("text").join(words, "text_key", "left").select(
        "doc_id", "text_key", "base",
        F.when(F.col("words").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "words"))).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in (*KINDS, "term")])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced: patterns by their kind in brackets, words by nothing.

    All rows and columns stay; n_chars, if there is one, counts the new text.
    """
    folder = scratch_dir(spark, "redaction")
    find_personal_data(spark, docs.select("doc_id", "text")).filter(F.size("spans") > 0).select(
        "text_key", "spans").dropDuplicates(["text_key"]).write.parquet(folder)
    text = F.coalesce("text", F.lit(""))
    labels = F.array(*[F.lit(f"[{k}]") for k in KINDS], F.lit(""))

    def replace(state: Column, span: Column) -> Column:
        before = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        done = F.struct(span["end"].alias("at"),
                        F.concat(state["out"], before, F.element_at(labels, span["kind"] + 1)).alias("out"))
        # A span that overlaps the one before only extends it.
        longer = F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out"))
        return F.when(span["start"] >= state["at"], done).otherwise(longer)

    clean = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), replace)
    spans = spark.read.parquet(folder).withColumnRenamed("text_key", "found_key")
    joined = docs.withColumn("own_key", _text_key(text)).join(spans, F.col("own_key") == F.col("found_key"), "left")
    joined = joined.withColumn("clean", F.when(F.col("spans").isNotNull(), clean))
    text = F.when(F.col("clean").isNull(), F.col("text")).otherwise(
        F.concat("clean.out", F.substring(F.col("text"), F.col("clean.at") + 1, F.length("text"))))
    joined = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return joined.select(*docs.columns)
