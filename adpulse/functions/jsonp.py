"""Reading business districts out of reverse-geocoder answers.

A usable answer has HTTP status 200 and a body that is exactly
``renderReverse&&renderReverse(J)`` with ``J`` a JSON object. Its business
text is ``result.business`` when that is a non-empty string, else the
``tag`` of the first element of the top-level ``pois`` list when non-empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The JSONP wrapper around a geocoder answer.
WRAPPER_PREFIX = "renderReverse&&renderReverse("
WRAPPER_SUFFIX = ")"


def wrapped(body: Column) -> Column:
    """True when the body is the JSONP wrapper around something."""
    return body.startswith(WRAPPER_PREFIX) & body.endswith(WRAPPER_SUFFIX) & (
        F.length(body) >= len(WRAPPER_PREFIX) + len(WRAPPER_SUFFIX))


def inner_json(body: Column) -> Column:
    """The text between the wrapper's opening and closing parts."""
    start = len(WRAPPER_PREFIX) + 1
    return F.substr(body, F.lit(start), F.length(body) - F.lit(len(WRAPPER_PREFIX) + len(WRAPPER_SUFFIX)))


def _answer(body: Column) -> Column:
    """The text between the wrapper's parts as the only element of a JSON array, NULL if that is no JSON.

    In brackets, text after the object is an error or a second element instead of being ignored.
    """
    return F.try_parse_json(F.concat(F.lit("["), inner_json(body), F.lit("]")))


def _is_type(value: Column, name: str) -> Column:
    return F.schema_of_variant(value).startswith(name)


def _text(answer: Column, path: str) -> Column:
    """The non-empty string at ``path``; NULL for anything else, numbers and lists included."""
    value = F.try_variant_get(answer, f"$[0].{path}", "variant")
    text = F.when(_is_type(value, "STRING"), F.try_variant_get(answer, f"$[0].{path}", "string"))
    return F.when(text != "", text)


def well_formed(body: Column) -> Column:
    """True when the body is the wrapper around one JSON object."""
    answer = _answer(body)
    one = F.try_variant_get(answer, "$[1]", "variant").isNull()
    return F.coalesce(wrapped(body) & one & _is_type(F.try_variant_get(answer, "$[0]", "variant"), "OBJECT"), F.lit(False))


def business_text(status: Column, body: Column, nested_pois: bool = False) -> Column:
    """The business text of one answer, NULL when it has none.

    With ``nested_pois`` a ``pois`` list under ``result`` is also tried.
    """
    paths = ["result.business", "pois[0].tag"] + (["result.pois[0].tag"] if nested_pois else [])
    return F.when((status == 200) & well_formed(body), F.coalesce(*[_text(_answer(body), p) for p in paths]))


def failure_reason(status: Column, body: Column, business: Column) -> Column:
    """Why an answer yields no business: 'status', 'malformed' or 'empty' (NULL if it has one)."""
    return (F.when(business.isNotNull(), F.lit(None).cast("string"))
            .when(status.isNull() | (status != 200), F.lit("status"))
            .when(~well_formed(body), F.lit("malformed"))
            .otherwise(F.lit("empty")))
