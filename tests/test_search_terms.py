"""Corrections and coverage of searched terms against plain comparisons with every name."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kmpost.operators import corrections
from kmpost.plans import facility, reports
from tests.conftest import data_dir


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def holds(terms, phrase):
    return any(terms[i:i + len(phrase)] == phrase for i in range(len(terms) - len(phrase) + 1))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def names(spark, folder):
    return [(r["osm_id"], r["terms"]) for r in facility.build_facility_names(spark, folder).collect()]


def searched(spark, folder, kept):
    tokens = {r["request_id"]: tuple(r["tokens"]) for r in facility.normalize_names(spark, folder).collect()}
    return Counter(tokens[r["request_id"]] for r in kept.collect() if r["mode"] in ("name", "q") and tokens[r["request_id"]])


def test_corrections_match_all_comparisons(spark, folder, names):
    frequency = Counter(t for _, terms in names for t in set(terms))
    expected = {}
    for tokens, requests in searched(spark, folder, reports.zero_result_searches(spark, folder)).items():
        if all(t in frequency for t in tokens):
            continue
        repaired = []
        for token in tokens:
            allowed = 0 if len(token) < 3 else 1 if len(token) <= 5 else 2
            near = [(d, -n, known.encode(), known) for known, n in frequency.items()
                    if token not in frequency and abs(len(known) - len(token)) <= allowed
                    and (d := distance(token, known)) <= allowed]
            repaired.append(token if token in frequency else min(near)[-1] if near and allowed else None)
        whole = None not in repaired
        found = {osm_id for osm_id, terms in names if whole and holds(terms, repaired)}
        expected[" ".join(tokens)] = (requests, " ".join(repaired) if whole else None, len(found))
    rows = facility.suggest_search_corrections(spark, folder).collect()
    assert {r["term_key"]: (r["requests"], r["corrected"], r["facilities"]) for r in rows} == expected
    assert len(rows) == len(expected) > 0


def test_coverage_matches_all_comparisons(spark, folder, names):
    valid = facility.validate_facility_requests(spark, folder).filter("error_type is null")
    expected = {" ".join(tokens): (requests, any(set(tokens) <= set(terms) for _, terms in names),
                                   any(holds(terms, list(tokens)) for _, terms in names))
                for tokens, requests in searched(spark, folder, valid).items()}
    rows = facility.facility_search_term_coverage(spark, folder).collect()
    assert {r["term_key"]: (r["requests"], r["all_tokens"], r["phrase"]) for r in rows} == expected


def test_nearest_words_by_edits_frequency_and_order(spark):
    known = {"station": 5, "stationen": 9, "nation": 7, "bahn": 2, "bahm": 2, "hahn": 3, "ab": 1, "längenfeld": 1,
             "verylongcompoundwordhere": 1}
    misspelt = {"statoin": "station", "sation": "nation", "bahk": "bahm", "xbahn": "bahn", "ac": None, "abc": "ab",
                "langenfelt": "längenfeld", "eryllongcompoundwordhere": "verylongcompoundwordhere", "zzzzzz": None,
                "verylongcompoundwordhe": "verylongcompoundwordhere"}
    unknown = spark.createDataFrame([(t,) for t in misspelt], "token string")
    found = corrections.nearest_words(unknown, spark.createDataFrame(list(known.items()), "token string, frequency long"))
    got = {r["token"]: r["replacement"] for r in found.collect()}
    assert got == {t: r for t, r in misspelt.items() if r}


def test_deletion_keys_are_few_and_bounded(spark):
    row = spark.range(1).select(F.size(corrections.deletion_keys(F.lit("abcdefghijklmnopqrst"))).alias("n"),
                                corrections.deletion_keys(F.lit("ab")).alias("short")).first()
    assert row["n"] == 1 + 8 + 28 and set(row["short"]) == {"ab", "a", "b", ""}
