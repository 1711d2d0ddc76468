"""JSON amount payloads: one object from order number to amount per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def amount_map_summary(payload: Column) -> tuple[Column, Column, Column]:
    """``(valid, n_amounts, total)`` of a JSON object whose values are numbers or null.

    A payload is valid when the whole text is one JSON object of numbers or nulls;
    truncated text, trailing text, quoted numbers, single quotes, NaN tokens and non-objects
    are invalid and give null counts. A key repeated inside the object keeps its last
    value, so earlier entries with the same key are dropped.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    single_value = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    parsed = F.when(single_value, F.from_json(payload, "map<string,double>", strict))
    entries = F.map_entries(parsed)
    last_wins = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))),
                               lambda later: later["key"] == e["key"]),
    )
    amounts = F.filter(F.transform(last_wins, lambda e: e["value"]), lambda v: v.isNotNull())
    valid = parsed.isNotNull()
    n_amounts = F.when(valid, F.size(amounts).cast("int"))
    total = F.when(valid, F.aggregate(amounts, F.lit(0.0), lambda acc, v: acc + v))
    return valid, n_amounts, total
