"""Spelling corrections of search terms that hold words no facility name has.

Two words within two edits of each other become equal once at most two letters are deleted from
each, and the same holds for their beginnings. Known words are therefore indexed by their first
letters with up to two of them deleted: at most 37 keys a word, however long it is. Misspelt words
meet them by an equi-join on such a key and the word's length, and the exact distance decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kmpost.operators.facilities import token_frequencies
from kmpost.operators.search import TERM_KEY, distinct_phrases, match_phrase_keys

INDEXED_LETTERS = 8
MOST_EDITS = 2
#: Words this short are not corrected, and words up to the second length by one edit only.
SHORTEST, SHORT = 3, 5


def _one_deleted(words: Column) -> Column:
    """All texts that arise from a list of texts when one character of each is deleted."""
    return F.flatten(F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.char_length(w), F.lit(1))),
        lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.char_length(w))))))


def deletion_keys(word: Column, edits: int = MOST_EDITS) -> Column:
    """The first letters of a word, whole and with up to ``edits`` of them deleted."""
    found = [F.array(F.substring(word, 1, INDEXED_LETTERS))]
    for _ in range(edits):
        found.append(F.array_distinct(_one_deleted(found[-1])))
    return F.array_distinct(F.concat(*found))


def nearest_words(unknown: DataFrame, frequencies: DataFrame) -> DataFrame:
    """(token, replacement) for each unknown ``token`` that has a known word close enough.

    ``frequencies`` holds the known words (token, frequency). The fewest edits win, then the more
    frequent word, then string order. An edit inserts, deletes or replaces one character.
    """
    length = F.char_length("token")
    allowed = F.when(length <= SHORT, F.lit(1)).otherwise(F.lit(MOST_EDITS))
    probes = (unknown.filter(length >= SHORTEST).select("token", allowed.alias("allowed"))
              .withColumn("length", F.explode(F.sequence(length - F.col("allowed"), length + F.col("allowed"))))
              .withColumn("key", F.explode(F.when(F.col("allowed") == 1, deletion_keys(F.col("token"), 1))
                                           .otherwise(deletion_keys(F.col("token"))))))
    index = frequencies.select(F.col("token").alias("known"), "frequency", length.alias("length"),
                               F.explode(deletion_keys(F.col("token"))).alias("key"))
    edits = F.levenshtein("token", "known", MOST_EDITS)
    near = probes.join(index, ["key", "length"]).withColumn("edits", edits).filter(F.col("edits").between(0, F.col("allowed")))
    best = F.min(F.struct("edits", (-F.col("frequency")).alias("rarity"), "known"))
    return near.groupBy("token").agg(best["known"].alias("replacement"))


def correct_terms(searches: DataFrame, name_index: DataFrame) -> DataFrame:
    """Corrections of searched terms with unknown words: (term_key, requests, corrected, facilities).

    ``searches`` holds (term_key, tokens, requests), one row for each term; terms of known words only are left
    out. ``corrected`` is null if a word has no replacement. ``facilities`` counts those the corrected term finds.
    """
    frequencies = token_frequencies(name_index)
    words = searches.select(TERM_KEY, F.posexplode("tokens").alias("pos", "token"))
    unknown = words.select("token").distinct().join(frequencies, "token", "left_anti")
    repaired = (unknown.withColumn("unknown", F.lit(True)).join(
        nearest_words(unknown, frequencies).withColumnRenamed("token", "misspelt"), F.col("token") == F.col("misspelt"), "left"))
    told = words.join(repaired.drop("misspelt"), "token", "left").select(
        TERM_KEY, "pos", F.coalesce("unknown", F.lit(False)).alias("unknown"),
        F.when(F.col("unknown"), F.col("replacement")).otherwise(F.col("token")).alias("token"))
    # A term is one request parameter, so its words fit into a row.
    terms = (told.groupBy(TERM_KEY).agg(F.max("unknown").alias("unknown"), F.array_sort(F.collect_list(F.struct("pos", "token")))
                                        .alias("words")).filter("unknown")
             .withColumn("tokens", F.transform("words", lambda w: w["token"])))
    whole = F.forall("tokens", lambda t: t.isNotNull())
    corrected = terms.select(TERM_KEY, F.when(whole, F.array_join("tokens", " ")).alias("corrected"),
                             F.when(whole, F.col("tokens")).alias("tokens"))
    phrases = distinct_phrases(corrected.filter("corrected is not null").select("tokens"))
    found = (match_phrase_keys(phrases, name_index).select(TERM_KEY, "osm_id").distinct()
             .groupBy(F.col(TERM_KEY).alias("corrected")).agg(F.count(F.lit(1)).alias("facilities")))
    return (searches.select(TERM_KEY, "requests").join(corrected.drop("tokens"), TERM_KEY).join(found, "corrected", "left")
            .select(TERM_KEY, "requests", "corrected", F.coalesce("facilities", F.lit(0)).alias("facilities")))
