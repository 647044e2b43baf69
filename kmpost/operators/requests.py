"""Validation of request logs: each request is labelled valid (with its parameters) or rejected.

Logged requests keep their parameters as received text, so that malformed values can be
rejected with the same reasons, in the same order of precedence, as a single lookup.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kmpost.functions.parse import (decimal_rest, decimal_value, float_value, integer_value, is_float_text,
                                    is_integer_text)
from kmpost.functions.text import normalize_text, tokens_of_normalized
from kmpost.schemas import FACILITY_DEFAULT_LIMIT, MAX_LIMIT, MILESTONE_DEFAULT_LIMIT

SEARCH_PARAMETERS = ["q", "name", "ref", "uic_ref"]


def one_row_per_request(requests: DataFrame) -> DataFrame:
    """Repeated log rows share a request id and are identical; keep one."""
    return requests.dropDuplicates(["request_id"])


def _given(col: Column) -> Column:
    return col.isNotNull() & (col != F.lit(""))


def _limit_errors(limit: Column) -> Column:
    """The limit checks shared by both request kinds, in precedence order."""
    value = integer_value(limit)
    return (F.when(limit.isNotNull() & ~is_integer_text(limit), F.lit("limit_not_integer"))
            .when(limit.isNotNull() & (value > MAX_LIMIT), F.lit("limit_too_high"))
            .when(limit.isNotNull() & (value < 0), F.lit("limit_negative")))


def validate_facility_requests(requests: DataFrame, *carried: str) -> DataFrame:
    """(request_id, mode, term, limit, error_type), one row per request id.

    Exactly one of q, name, ref and uic_ref must be given (non-null, non-empty); then the
    limit must be an integer text between 0 and 200; name and combined searches must not
    contain the wildcard characters ``%`` or ``_``. The first failing check names the error.
    Columns named in ``carried`` are kept as they are.
    """
    reqs = one_row_per_request(requests)
    given = [_given(F.col(p)) for p in SEARCH_PARAMETERS]
    n_given = reduce(lambda a, b: a + b, [g.cast("int") for g in given])
    mode = reduce(lambda acc, p: acc.when(_given(F.col(p)), F.lit(p)), SEARCH_PARAMETERS[1:],
                  F.when(_given(F.col(SEARCH_PARAMETERS[0])), F.lit(SEARCH_PARAMETERS[0])))
    term = F.coalesce(*[F.when(_given(F.col(p)), F.col(p)) for p in SEARCH_PARAMETERS])
    limit_error = _limit_errors(F.col("limit"))
    wildcard = mode.isin("name", "q") & (term.contains("%") | term.contains("_"))
    error = (F.when(n_given > 1, F.lit("multiple_query_args"))
             .when(n_given == 0, F.lit("no_query_arg"))
             .otherwise(F.coalesce(limit_error, F.when(wildcard, F.lit("wildcard_in_query")))))
    limit = F.coalesce(integer_value(F.col("limit")), F.lit(FACILITY_DEFAULT_LIMIT)).cast("int")
    labelled = reqs.select("request_id", mode.alias("mode"), term.alias("term"), limit.alias("limit"),
                           error.alias("error_type"), *carried)
    ok = F.col("error_type").isNull()
    return labelled.select("request_id",
                           F.when(ok, F.col("mode")).alias("mode"),
                           F.when(ok, F.col("term")).alias("term"),
                           F.when(ok, F.col("limit")).alias("limit"),
                           "error_type", *carried)


def normalize_requests(requests: DataFrame) -> DataFrame:
    """(request_id, term, normalized, tokens) for every request with a q or name term (q wins)."""
    reqs = one_row_per_request(requests.filter(_given(F.col("q")) | _given(F.col("name"))))
    term = F.when(_given(F.col("q")), F.col("q")).otherwise(F.col("name"))
    with_term = reqs.select("request_id", term.alias("term"))
    normalized = normalize_text(F.col("term"))
    return with_term.select("request_id", "term", normalized.alias("normalized"),
                            tokens_of_normalized(normalized).alias("tokens"))


def validate_milestone_requests(requests: DataFrame, *carried: str) -> DataFrame:
    """(request_id, ref, position, limit, error_type), one row per request id.

    Keeps ``position_text`` and its exact decimal value for the mileage band, which is
    computed in decimal before it is rounded to double. Columns named in ``carried`` are kept as they are.
    """
    reqs = one_row_per_request(requests)
    pos = F.col("position")
    error = (F.when(F.col("ref").isNull() | pos.isNull(), F.lit("no_query_arg"))
             .when(~is_float_text(pos), F.lit("position_not_float"))
             .otherwise(_limit_errors(F.col("limit"))))
    limit = F.coalesce(integer_value(F.col("limit")), F.lit(MILESTONE_DEFAULT_LIMIT)).cast("int")
    labelled = reqs.select("request_id", "ref", float_value(pos).alias("position"), limit.alias("limit"),
                           decimal_value(pos).alias("position_decimal"), decimal_rest(pos).alias("position_rest"),
                           error.alias("error_type"), *carried)
    ok = F.col("error_type").isNull()
    return labelled.select("request_id",
                           F.when(ok, F.col("ref")).alias("ref"),
                           F.when(ok, F.col("position")).alias("position"),
                           F.when(ok, F.col("limit")).alias("limit"),
                           "error_type",
                           F.when(ok, F.col("position_decimal")).alias("position_decimal"),
                           F.when(ok, F.col("position_rest")).alias("position_rest"), *carried)
