"""Station codes as the map knew them at a given time.

Each node's edits are turned into states with the time from which and until which they held. A late edit
counts from its arrival on, and never replaces a higher version that came before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kmpost.operators.facilities import build_facility_codes, is_facility
from kmpost.schemas import MAX_LIMIT

#: Request modes that look up a code, with the tag that holds it.
CODE_TAGS = {"ref": "railway:ref", "uic_ref": "uic_ref"}


def _codes(tags: Column) -> Column:
    """The codes of a facility as (mode, term) pairs."""
    pairs = [F.struct(F.lit(mode).alias("mode"), F.try_element_at(tags, F.lit(tag)).alias("term"))
             for mode, tag in CODE_TAGS.items()]
    return F.filter(F.array(*pairs), lambda c: c["term"].isNotNull())


def code_history(points: DataFrame, edits: DataFrame) -> DataFrame:
    """(mode, term, osm_id, name, edit_id, since, until): which facility had which code, and when.

    ``edit_id`` tells the edit that gave the node this state; it and ``since`` are null for the snapshot's own
    rows. ``until`` is null for the last state.
    """
    facility = (F.col("action") != "delete") & is_facility(F.col("railway"), F.col("tags"))
    # Only codes and names go through the window, not whole tag maps.
    slim = edits.select("osm_id", "edit_id", "received_at", "name", F.struct("version", "edit_id").alias("order"),
                        F.when(facility, _codes(F.col("tags"))).alias("codes"))
    arrivals = Window.partitionBy("osm_id").orderBy("received_at")
    known = arrivals.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    deciding = slim.withColumn("highest", F.max("order").over(known)).filter(F.col("order") == F.col("highest"))
    # Redelivered copies hold for no time at all, except the last of them.
    states = deciding.withColumn("until", F.lead("received_at").over(arrivals)).select(
        "osm_id", "name", "edit_id", F.col("received_at").alias("since"), "until", F.inline("codes"))
    first = edits.groupBy("osm_id").agg(F.min("received_at").alias("until"))
    original = build_facility_codes(points).join(first, "osm_id", "left").select(
        "osm_id", "name", F.lit(None).cast("long").alias("edit_id"), F.lit(None).cast("timestamp").alias("since"), "until",
        F.inline(_codes(F.col("tags"))))
    columns = ["mode", "term", "osm_id", "name", "edit_id", "since", "until"]
    return original.select(*columns).unionByName(states.select(*columns))


def lookups_as_of(requests: DataFrame, history: DataFrame) -> DataFrame:
    """(request_id, result_pos, osm_id, name, edit_id) of code lookups (request_id, mode, term, limit, requested_at)."""
    at = F.col("requested_at")
    held = ((F.col("since").isNull() | (F.col("since") <= at)) & (F.col("until").isNull() | (at < F.col("until"))))
    found = requests.join(history, ["mode", "term"]).filter(held)
    order = Window.partitionBy("request_id").orderBy("osm_id")
    # The fixed bound lets Spark cut every request's rows before they are shuffled.
    return (found.withColumn("result_pos", F.row_number().over(order)).filter(F.col("result_pos") <= F.lit(MAX_LIMIT))
            .filter(F.col("result_pos") <= F.col("limit"))
            .select("request_id", "result_pos", "osm_id", "name", "edit_id"))
