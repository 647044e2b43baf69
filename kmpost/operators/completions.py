"""Completion of typed beginnings by facility names.

Names and typed beginnings meet by equal beginnings of up to ``ANCHOR`` characters. A name therefore takes
part with a bounded number of rows for each of its words, however long it is, and no name is compared with
beginnings it doesn't share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kmpost.operators.search import TERM_KEY, top_per_key

ANCHOR = 32
SUGGESTIONS = 20


def suggested_names(facility_names: DataFrame) -> DataFrame:
    """(name_value, terms, route_count) of each different name text, with the highest count of its facilities."""
    return facility_names.groupBy("name_value").agg(
        F.first("terms").alias("terms"), F.max(F.coalesce("route_count", F.lit(0))).alias("route_count"))


def complete_terms(typed: DataFrame, facility_names: DataFrame) -> DataFrame:
    """(term_key, position, name_value, route_count): the most important names that continue each ``term_key``.

    A name continues a typed beginning if its words from any one on, joined by spaces, start with it. Names
    are ordered by route count, then by text; a beginning that no name continues gives no row.
    """
    text = F.array_join("terms", " ")
    # Every word has a letter and a space, so this many words fill an anchor.
    endings = F.transform(F.sequence(F.lit(1), F.size("terms")),
                          lambda i: F.substring(F.array_join(F.slice("terms", i, ANCHOR), " "), 1, ANCHOR))
    anchors = F.flatten(F.transform(endings, lambda e: F.transform(
        F.sequence(F.lit(1), F.char_length(e)), lambda n: F.substring(e, F.lit(1), n))))
    names = (suggested_names(facility_names).filter(F.size("terms") > 0)
             .select("name_value", "route_count", text.alias("text"), F.explode(F.array_distinct(anchors)).alias("anchor"))
             # Only an anchor of full length leaves something to compare.
             .withColumn("text", F.when(F.char_length("anchor") == ANCHOR, F.concat(F.lit(" "), "text"))))
    beginnings = typed.select(TERM_KEY).distinct().withColumn("anchor", F.substring(TERM_KEY, 1, ANCHOR))
    continued = beginnings.join(names, "anchor").filter(
        F.col("text").isNull() | F.contains("text", F.concat(F.lit(" "), TERM_KEY)))
    best = top_per_key(continued, TERM_KEY, [F.desc("route_count"), F.asc("name_value")], SUGGESTIONS)
    return best.select(TERM_KEY, F.col("result_pos").alias("position"), "name_value", "route_count")
