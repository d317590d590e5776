"""Quote-API responses: usability checks, series parsing and typing.

A response row is (response_id, symbol, requested_at, status, body). A usable
response has status 200 and a JSON body whose top-level object holds a
``Time Series (Daily)`` object: dates (yyyy-MM-dd) to objects of the text
fields ``1. open`` .. ``5. volume``.

Everything here is row-local: bodies are parsed with ``from_json`` into a map
(which keeps document order), and per-response decisions (latest 90 dates,
whole-response rejection) use array functions on that map, so no step
shuffles response bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import midnight
from tidemark.functions.text import (
    is_date_text, is_decimal_text, is_integer_text, parse_date_text, to_bigint, to_decimal_10_4,
    to_double,
)

SERIES_KEY = "Time Series (Daily)"
# Output column and payload field name of each bar value, in payload order.
FIELDS = [("open", "1. open"), ("high", "2. high"), ("low", "3. low"),
          ("close", "4. close"), ("volume", "5. volume")]
PRICES = ["open", "high", "low", "close"]

# JSON as the standard has it: no single quotes, no NaN.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ENTRIES = f"`{SERIES_KEY}` map<string, map<string, string>>"
_ENTRY_TEXTS = f"`{SERIES_KEY}` map<string, string>"

FLOAT_TABLE_SYMBOL_LENGTH = 5
DECIMAL_TABLE_SYMBOL_LENGTH = 10


def _series() -> Column:
    """The series object of ``body``. Only where an entry is not an object are
    entries read one by one from their own text; such an entry has no fields."""
    texts = F.from_json("body", _ENTRY_TEXTS, STRICT)[SERIES_KEY]
    one_by_one = F.transform_values(texts, lambda _, text: F.from_json(text, "map<string, string>", STRICT))
    return F.coalesce(F.from_json("body", _ENTRIES, STRICT)[SERIES_KEY], one_by_one)


def with_series(responses: DataFrame) -> DataFrame:
    """Adds ``series`` (the parsed map, null when unusable) and ``reason``:
    the first failing check of 'status', 'not_json', 'no_series', or null.

    A body is JSON when an array of it and its own hash has just these two
    elements. Text after the value, a cut value, or brackets that close the
    array and open another all fail that. Bodies are parsed in a generator:
    filters on the result stay above it, so none parses them again.
    """
    own_hash = F.xxhash64("body").cast("string")
    values = F.from_json(F.concat(F.lit("["), "body", F.lit(","), own_hash, F.lit("]")), "array<string>", STRICT)
    ok_status = F.col("status") == 200
    parsed = F.struct(F.when(ok_status, (F.size(values) == 2) & (F.get(values, F.lit(1)) == own_hash)).alias("_is_json"),
                      F.when(ok_status, _series()).alias("_series"))
    is_json = F.coalesce("_is_json", F.lit(False))
    return (responses.select("*", F.inline(F.array(parsed)))
            .withColumn("series", F.when(is_json, F.col("_series")))
            .withColumn("reason", F.when(~ok_status, F.lit("status"))
                        .when(~is_json, F.lit("not_json"))
                        .when(F.col("series").isNull(), F.lit("no_series")))
            .drop("_is_json", "_series"))


def failed_responses(responses: DataFrame) -> DataFrame:
    """Responses that cannot be used at all, with the first failing check."""
    return (with_series(responses).where(F.col("reason").isNotNull())
            .select("response_id", "symbol", "status", "reason"))


def usable_responses(responses: DataFrame) -> DataFrame:
    return with_series(responses).where(F.col("reason").isNull()).drop("reason", "body")


def parse_daily_series(responses: DataFrame) -> DataFrame:
    """One record per series entry of usable responses: document position,
    the date key as written and the five fields as raw text (null when absent)."""
    usable = usable_responses(responses)
    exploded = usable.select("response_id", "symbol",
                             F.posexplode("series").alias("pos", "date", "_f"))
    return exploded.select("response_id", "symbol", "pos", "date",
                           *[F.try_element_at("_f", F.lit(k)).alias(name) for name, k in FIELDS])


def response_summary(responses: DataFrame) -> DataFrame:
    """Entries, covered dates and whether entry dates strictly decrease with
    position, per usable response."""
    usable = usable_responses(responses)
    dates = F.transform(F.map_keys("series"), parse_date_text)
    n = F.size("series")
    pairs = F.greatest(n - 1, F.lit(0))
    strictly_down = F.forall(
        F.zip_with(F.slice(dates, 1, pairs), F.slice(dates, 2, pairs), lambda a, b: b < a),
        lambda x: F.coalesce(x, F.lit(False)))
    return usable.select("response_id", "symbol", "requested_at",
                         n.cast("int").alias("n_entries"),
                         F.array_min(dates).alias("first_date"),
                         F.array_max(dates).alias("last_date"),
                         F.when(n <= 1, F.lit(True)).otherwise(strictly_down).alias("newest_first"))


def record_reasons(records: DataFrame, max_symbol_length: int = FLOAT_TABLE_SYMBOL_LENGTH) -> Column:
    """Every rule a parsed record breaks for the floating-point price table,
    in a fixed order."""
    checks = [F.when(~is_date_text("date"), F.lit("bad_date"))]
    for name, _ in FIELDS:
        valid = is_integer_text(name) if name == "volume" else is_decimal_text(name)
        checks.append(F.when(F.col(name).isNull(), F.lit(f"missing_{name}"))
                      .when(~valid, F.lit(f"bad_{name}")))
    checks.append(F.when(F.length("symbol") > max_symbol_length, F.lit("symbol_too_long")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def bar_record_rejects(records: DataFrame) -> DataFrame:
    return (records.withColumn("reasons", record_reasons(records)).where(F.size("reasons") > 0)
            .select("response_id", "pos", "symbol", "date", "reasons"))


def type_float_bars(records: DataFrame) -> DataFrame:
    """Typed floating-point bars: prices as the nearest double, volume bigint."""
    return records.select("response_id", "pos", "symbol", parse_date_text("date").alias("date"),
                          *[to_double(p).alias(p) for p in PRICES],
                          to_bigint("volume").alias("volume"))


def normalize_bars(records: DataFrame) -> DataFrame:
    """Every valid record as a floating-point bar; nothing is de-duplicated."""
    valid = records.where(F.size(record_reasons(records)) == 0)
    return type_float_bars(valid)


def _decimal_ok(date, fields: dict, symbol, max_symbol_length: int) -> Column:
    ok = parse_date_text(date).isNotNull() & (F.length(symbol) <= max_symbol_length)
    for p in PRICES:
        ok = ok & to_decimal_10_4(fields[p]).isNotNull()
    return ok & to_bigint(fields["volume"]).isNotNull()


def normalize_bars_decimal(records: DataFrame,
                           max_symbol_length: int = DECIMAL_TABLE_SYMBOL_LENGTH) -> DataFrame:
    """Records the decimal price table can hold, typed for it: date at
    midnight, prices decimal(10,4) rounded half up from the text, volume bigint."""
    fields = {name: F.col(name) for name, _ in FIELDS}
    kept = records.where(_decimal_ok(F.col("date"), fields, F.col("symbol"), max_symbol_length))
    return kept.select("response_id", "pos", "symbol", midnight(parse_date_text("date")).alias("date"),
                       *[to_decimal_10_4(p).alias(p) for p in PRICES],
                       to_bigint("volume").alias("volume"))


def latest_entries(series: Column, n: int) -> Column:
    """The entries of the ``n`` latest dates of a series map, as an array of
    structs (date text and the five raw fields), computed inside the row.

    Entries are flattened to text structs in one pass and sorted by date, so
    no map lookup by key is needed (a lookup scans the map).
    """
    flat = F.transform(F.map_entries(series), lambda e: F.struct(
        e["key"].alias("date"),
        *[F.try_element_at(e["value"], F.lit(f)).alias(name) for name, f in FIELDS]))
    return F.slice(F.sort_array(flat, asc=False), 1, n)


def float_entry_ok(e: Column) -> Column:
    ok = is_date_text(e["date"]) & is_integer_text(e["volume"])
    for p in PRICES:
        ok = ok & is_decimal_text(e[p])
    return ok


def decimal_entry_ok(e: Column) -> Column:
    ok = is_date_text(e["date"]) & to_bigint(e["volume"]).isNotNull()
    for p in PRICES:
        ok = ok & to_decimal_10_4(e[p]).isNotNull()
    return ok


def head_slice(records: DataFrame, n: int = 90) -> DataFrame:
    """The first ``n`` entries of each response in document order."""
    return records.where(F.col("pos") < n).select("response_id", "pos", "symbol", "date")


def tail_slice(responses: DataFrame, n: int = 90) -> DataFrame:
    """The last ``n`` entries of each response in document order. The entry
    count comes from the map size in the same row, so no window is needed."""
    usable = usable_responses(responses).withColumn("_size", F.size("series"))
    exploded = usable.select("response_id", "symbol", "_size",
                             F.posexplode("series").alias("pos", "date", "_f"))
    return (exploded.where(F.col("pos") >= F.col("_size") - n)
            .select("response_id", "pos", "symbol", "date"))
