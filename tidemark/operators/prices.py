"""Price loading: choosing the bars a load applies and computing the next
contents of the price tables under each write policy.

* Keyed upsert: the entries of each accepted response's 90 latest dates; per
  (symbol, date) the latest response wins; target rows with that key are
  replaced, all others stay.
* Full refresh: each symbol's latest response, validated whole for the
  decimal table; failing symbols are skipped and reported.
* One-day replacement: one bar per symbol from the run date's column batches;
  the run date's rows are replaced, other dates stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import midnight
from tidemark.functions.text import parse_date_text, to_bigint, to_decimal_10_4, to_double
from tidemark.operators.keyed import latest_per_key
from tidemark.sources import quotes as q

PRICE_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume"]


def _reject_reason(entries, symbol_limit: int, entry_ok) -> F.Column:
    return (F.when(F.length("symbol") > symbol_limit, F.lit("symbol_too_long"))
            .when(~F.forall(entries, entry_ok), F.lit("bad_record")))


def _checked(responses: DataFrame, latest: int, symbol_limit: int, entry_ok) -> DataFrame:
    taken = q.with_series(responses).select("response_id", "symbol", "requested_at", "reason",
                                            q.latest_entries(F.col("series"), latest).alias("_e"))
    return taken.withColumn("reason", F.coalesce(F.col("reason"), _reject_reason(F.col("_e"), symbol_limit, entry_ok)))


def checked_for_upsert(responses: DataFrame, latest: int = 90,
                       symbol_limit: int = q.FLOAT_TABLE_SYMBOL_LENGTH) -> DataFrame:
    """Responses with the entries of their latest dates (``_e``) and the first
    ``reason`` the floating-point table cannot take them. Bodies are parsed
    here and nowhere later, so a load that needs both parts stores this once."""
    return _checked(responses, latest, symbol_limit, q.float_entry_ok)


def rejected(checked: DataFrame) -> DataFrame:
    """The responses that were turned away as a whole, with the reason."""
    return checked.where(F.col("reason").isNotNull()).select("response_id", "symbol", "reason")


def float_bars(checked: DataFrame) -> DataFrame:
    """The accepted entries as typed bars with their response's requested_at and response_id."""
    return (checked.where(F.col("reason").isNull())
            .select("response_id", "symbol", "requested_at", F.explode("_e").alias("_x"))
            .select("symbol", parse_date_text("_x.date").alias("date"),
                    *[to_double(F.col(f"_x.{p}")).alias(p) for p in q.PRICES],
                    to_bigint("_x.volume").alias("volume"), "requested_at", "response_id"))


def upsert_selection(responses: DataFrame, latest: int = 90,
                     symbol_limit: int = q.FLOAT_TABLE_SYMBOL_LENGTH) -> tuple[DataFrame, DataFrame]:
    """(accepted entries, rejected responses) for the floating-point upsert.

    A response is rejected whole when one of its taken entries is bad or its
    symbol is too long; unusable responses are rejected with their check.
    """
    checked = checked_for_upsert(responses, latest, symbol_limit)
    return float_bars(checked), rejected(checked)


def upsert_winners(accepted: DataFrame) -> DataFrame:
    """One entry per (symbol, date): latest requested_at, then greatest
    response_id. An aggregate, so it combines map-side."""
    best = latest_per_key(accepted, ["symbol", "date"], ["requested_at", "response_id"])
    return best.select(*PRICE_COLUMNS)


def checked_for_refresh(picked: DataFrame, latest: int = 90,
                        symbol_limit: int = q.DECIMAL_TABLE_SYMBOL_LENGTH) -> DataFrame:
    """Like ``checked_for_upsert``, for the decimal table."""
    return _checked(picked, latest, symbol_limit, q.decimal_entry_ok)


def latest_responses(responses: DataFrame) -> DataFrame:
    """Each symbol's latest response (greatest requested_at, then response_id).
    The choice is made on the narrow key columns, so only chosen bodies are read on."""
    chosen = (responses.select("symbol", "requested_at", "response_id").groupBy("symbol")
              .agg(F.max(F.struct("requested_at", "response_id")).alias("_m"))
              .select(F.col("_m.response_id").alias("response_id")))
    return responses.join(chosen, "response_id", "left_semi")


def decimal_bars(checked: DataFrame) -> DataFrame:
    """The accepted entries as bars of the decimal table with their response's requested_at and response_id."""
    return (checked.where(F.col("reason").isNull())
            .select("response_id", "symbol", "requested_at", F.explode("_e").alias("_x"))
            .select("symbol", midnight(parse_date_text("_x.date")).alias("date"),
                    *[to_decimal_10_4(F.col(f"_x.{p}")).alias(p) for p in q.PRICES],
                    to_bigint("_x.volume").alias("volume"), "requested_at", "response_id"))


def refresh_selection(responses: DataFrame, latest: int = 90,
                      symbol_limit: int = q.DECIMAL_TABLE_SYMBOL_LENGTH) -> tuple[DataFrame, DataFrame]:
    """(rows, failed symbols) for the full refresh of the decimal table, which
    uses each symbol's latest response."""
    checked = checked_for_refresh(latest_responses(responses), latest, symbol_limit)
    return decimal_bars(checked).select(*PRICE_COLUMNS), refresh_failures(checked)


def refresh_failures(checked: DataFrame) -> DataFrame:
    """The symbols a refresh skips, with the reason."""
    return rejected(checked).select("symbol", "response_id", "reason")


def refresh_report(responses: DataFrame, latest: int = 90,
                   symbol_limit: int = q.DECIMAL_TABLE_SYMBOL_LENGTH) -> DataFrame:
    """Per refreshed symbol: the response used and its number of bars, beside
    those of the refresh that ran before the latest request day.

    Both choices come from one aggregate over the narrow key columns, and only
    the chosen bodies are parsed, each once.
    """
    keys = responses.select("symbol", "requested_at", "response_id")
    last_day = keys.agg(F.max(F.to_date("requested_at"))).scalar()
    newest = F.struct("requested_at", "response_id")
    chosen = (keys.groupBy("symbol")
              .agg(F.max(newest).alias("_now"),
                   F.max(F.when(F.to_date("requested_at") < last_day, newest)).alias("_before")))
    uses = chosen.select(F.explode(F.array_distinct(F.array("_now.response_id", "_before.response_id")))
                         .alias("response_id"))
    used = (checked_for_refresh(responses.join(uses, "response_id", "left_semi"), latest, symbol_limit)
            .where(F.col("reason").isNull() & (F.size("_e") > 0))
            .groupBy("symbol").agg(F.collect_list(F.struct(
                "response_id", "requested_at", F.size("_e").cast("long").alias("n_bars"))).alias("_used")))

    def use(choice: str) -> F.Column:
        return F.get(F.filter("_used", lambda u: u["response_id"] == F.col(f"{choice}.response_id")), F.lit(0))

    return (chosen.join(used, "symbol").withColumn("_now", use("_now")).withColumn("_before", use("_before"))
            .where(F.col("_now").isNotNull())
            .select("symbol", "_now.*", *[F.col(f"_before.{c}").alias(f"previous_{c}")
                                          for c in ("response_id", "requested_at", "n_bars")]))


def bar_versions(accepted: DataFrame) -> DataFrame:
    """Every version of each (symbol, date) bar and the time it was the latest
    known. An offer equal to the one before it opens no version; of several
    offers of one moment the greatest response_id counts. All windows share
    one shuffle by (symbol, date)."""
    key = Window.partitionBy("symbol", "date")
    in_order = key.orderBy("requested_at", "response_id")
    by_version = key.orderBy("known_from")
    values = F.struct(*PRICE_COLUMNS[2:])
    offers = (accepted.withColumn("_next_at", F.lead("requested_at").over(in_order))
              .where(~F.col("_next_at").eqNullSafe(F.col("requested_at"))))
    opened = (offers.withColumn("_before", F.lag(values).over(in_order))
              .where(~values.eqNullSafe(F.col("_before")))
              .withColumnRenamed("requested_at", "known_from"))
    return opened.select("symbol", "date", F.row_number().over(by_version).alias("version"), "known_from",
                         F.lead("known_from").over(by_version).alias("known_to"), *PRICE_COLUMNS[2:])
