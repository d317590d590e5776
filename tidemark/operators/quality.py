"""Declared-table rules checked before a write: not-null columns, text
length limits and decimal ranges, each broken rule named in a reasons
array. Spark accepts NOT NULL in DDL without enforcing it and has no
primary keys, so rules are checked here and keys are audited with
``keyed.duplicate_keys``."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableRules:
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    decimal: dict[str, tuple[int, int]] = field(default_factory=dict)


# Rules of the raw tables, as declared by their DDL.
STOCK_DATA_RULES = TableRules(not_null=("symbol", "date"), max_length={"symbol": 5})
ALPHAVANTAGE_RULES = TableRules(
    not_null=("symbol", "date", "open", "high", "low", "close", "volume"),
    max_length={"symbol": 10},
    decimal={c: (10, 4) for c in ("open", "high", "low", "close")})
USER_SESSION_CHANNEL_RULES = TableRules(
    not_null=("userId",), max_length={"sessionId": 32, "channel": 32})


def check_constraints(df: DataFrame, rules: TableRules) -> tuple[DataFrame, DataFrame]:
    """(good rows, rejected rows with ``reasons``). Decimal rules apply to
    text or numbers: a value that does not fit decimal(p, s) after rounding
    half up is rejected."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in rules.not_null]
    checks += [F.when(F.length(c) > n, F.lit(f"long_{c}")) for c, n in rules.max_length.items()]
    checks += [F.when(F.col(c).isNotNull() & F.col(c).try_cast(f"decimal({p},{s})").isNull(),
                      F.lit(f"range_{c}"))
               for c, (p, s) in rules.decimal.items()]
    if not checks:
        return df, df.limit(0).withColumn("reasons", F.array().cast("array<string>"))
    marked = df.withColumn("reasons", F.filter(F.array(*checks), lambda x: x.isNotNull()))
    return (marked.where(F.size("reasons") == 0).drop("reasons"),
            marked.where(F.size("reasons") > 0))
