"""A copy of the rental database for a system that enforces lengths and foreign keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.history import latest_row_per_group
from starmart.operators.joins import checked_broadcast
from starmart.operators.sets import union_all
from starmart.sources.schemas import SPECS, TableSpec
from starmart.sources.tables import TableStore

# Parents come before the tables that refer to them.
TABLES = [
    "states", "city", "genre", "rating", "membership", "movieperson", "zipcode", "dvd", "members",
    "payment", "rental", "dvdreview", "rentalqueue", "moviepersonrole",
]


def _once(name: str, df: DataFrame) -> DataFrame:
    """Rows that count: copies of a rental or payment once, and each member as last extracted."""
    if name in ("rental", "payment"):
        return df.dropDuplicates([SPECS[name].primary_key])
    if name == "members":
        return latest_row_per_group(df, ["memberid"], "extracted_at", [c for c in df.columns if c not in ("memberid", "extracted_at")])
    return df


def with_broken_rule(df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]) -> DataFrame:
    """``df`` with the first rule of ``spec`` that a row breaks as ``broken_rule``; NULL if it keeps all.

    Checked are text lengths in code points, and foreign keys to the tables in ``parents``. A NULL key breaks no rule.
    """
    rules: list[tuple[str, Column]] = [
        (f"max_length({c})", F.char_length(c) > spec.length_limit(c)) for c in spec.string_columns
    ]
    marked = df
    for column, table, key in spec.foreign_keys:
        if table in parents:
            keys = checked_broadcast(parents[table].select(F.col(key).alias(f"_{column}")).distinct())
            marked = marked.join(keys, marked[column] == keys[f"_{column}"], "left")
            rules.append((f"foreign_key({column})", F.col(column).isNotNull() & F.col(f"_{column}").isNull()))
    return marked.select(*df.columns, F.coalesce(*(F.when(broken, F.lit(name)) for name, broken in rules)).alias("broken_rule"))


def migration_copy(tables: Mapping[str, DataFrame], store: TableStore) -> DataFrame:
    """Write the rows of every table that the new system will take, and the others with the rule they break.

    A key must lead to a row that was itself kept, so a rejected DVD takes its rentals along. Each table is stored in two
    parts, ``rejected=false`` and ``rejected=true``, in one write. Returns per table its ``source_rows``, and how many
    of them were kept, rejected, and replaced by a later or equal row.
    """
    kept: dict[str, DataFrame] = {}
    counts = []
    for name in TABLES:
        checked = with_broken_rule(_once(name, tables[name]), SPECS[name], kept)
        store.overwrite(name, checked.withColumn("rejected", F.col("broken_rule").isNotNull()), ["rejected"])
        stored = store.read(name)
        kept[name] = stored.filter(~F.col("rejected")).drop("rejected", "broken_rule")
        source = tables[name].agg(F.count(F.lit(1)).alias("source_rows"))
        parts = stored.agg(F.count_if(~F.col("rejected")).alias("rows_kept"), F.count_if("rejected").alias("rows_rejected"))
        counts.append(parts.withColumn("source_rows", source.scalar()).withColumn("table_name", F.lit(name)))
    replaced = F.col("source_rows") - F.col("rows_kept") - F.col("rows_rejected")
    return union_all(counts).select("table_name", "source_rows", "rows_kept", "rows_rejected", replaced.alias("rows_replaced"))
