"""Joins that handle key skew on the large side."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lead,
    lit,
    sequence,
    spark_partition_id,
    struct,
    unix_date,
    when,
)

BROADCAST_LIMIT_SETTING = "spark.digitlens.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
SALTS_SETTING = "spark.digitlens.joinSalts"
DEFAULT_SALTS = 32

_BYTES_PER_HASH_ENTRY = 48
# A key is hot if it has at least this fraction of the rows, so there are at most 1,000 hot keys.
_HOT_KEY_FRACTION = 0.001


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within the broadcast limit."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    row_bytes = f"{_BYTES_PER_HASH_ENTRY} + octet_length(to_json(struct(*)))"
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0] <= limit


class Lookup:
    """A lookup table with few rows per key, for joining to tables with skewed keys.

    Its size is estimated once, unless the caller passes ``small``. A small table is broadcast.
    Otherwise, the entries for hot keys are replicated across salt values, which spreads each hot
    key over several tasks that adaptive query execution can split further.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], small: bool | None = None
    ):
        self.table = table
        self.keys = list(keys)
        self.small = fits_broadcast(table) if small is None else small

    def join(self, df: DataFrame, how: str = "inner", once: bool = False) -> DataFrame:
        """Join ``df``, as the left side, to the lookup table.

        If the lookup table is large, the keys of ``df`` are scanned once first, without a shuffle.
        With ``once``, lookup entries are deduplicated by join key, with no extra shuffle.
        """
        if self.small:
            lookup_df = self.table.dropDuplicates(self.keys) if once else self.table
            return df.join(broadcast(lookup_df), self.keys, how)
        num_salts = int(df.sparkSession.conf.get(SALTS_SETTING, str(DEFAULT_SALTS)))
        is_hot_key = self._is_hot(df)
        salt_col = f"salt_{uuid.uuid4().hex}"
        # A hot key spans many partitions. Salting by partition ID spreads even identical rows and,
        # unlike random salting, is deterministic across task retries.
        salted_df = df.withColumn(
            salt_col, when(is_hot_key, spark_partition_id() % num_salts).otherwise(0)
        )
        max_salt = when(is_hot_key, num_salts - 1).otherwise(0)
        replicated_df = self.table.withColumn(
            salt_col, explode(sequence(lit(0), max_salt))
        )
        join_keys = [*self.keys, salt_col]
        replicated_df = (
            replicated_df.dropDuplicates(join_keys) if once else replicated_df
        )
        return salted_df.join(replicated_df.hint("merge"), join_keys, how).drop(
            salt_col
        )

    def _is_hot(self, df: DataFrame) -> Column:
        """Flag potential hot keys in ``df``, with no false negatives. For streams, flag all keys."""
        if df.isStreaming:
            return lit(True)
        dtypes = dict(df.dtypes)
        key_hash = f"xxhash64({', '.join(f'CAST(`{name}` AS {dtypes[name]})' for name in self.keys)})"
        hot_hashes = (
            df.selectExpr(f"{key_hash} AS key")
            .freqItems(["key"], _HOT_KEY_FRACTION)
            .first()[0]
        )
        return expr(
            f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_hashes)})"
            if hot_hashes
            else "false"
        )


def as_of_join(
    df: DataFrame, history: DataFrame, key: str, on: str, valid_from: str
) -> DataFrame:
    """Join each row to the ``history`` entry in effect for its ``key`` as of the date ``on``.

    Matches the entry with the latest ``valid_from`` on or before the date, with no lookback limit;
    unmatched rows get nulls. The history is exploded to one row per day up to each key's last
    entry, which also covers all later dates. This takes two equi-joins and avoids sorting ``df``.
    """
    payload_cols = [
        column for column in history.columns if column not in (key, valid_from)
    ]
    entries = history.groupBy(key, unix_date(valid_from).alias("_from")).agg(
        F.max(struct(*payload_cols)).alias("_entry")
    )
    next_valid_from = lead("_from").over(Window.partitionBy(key).orderBy("_from"))
    daily_history = entries.withColumn("_next", next_valid_from).select(
        key,
        "_entry",
        expr("explode(sequence(_from, coalesce(_next - 1, _from))) AS _day"),
    )
    last_days = history.groupBy(key).agg(unix_date(F.max(valid_from)).alias("_last"))

    clamped_day = expr(f"IF(unix_date({on}) > _last, _last, unix_date({on}))")
    dated_df = Lookup(last_days, [key]).join(df, "left").withColumn("_day", clamped_day)
    return (
        Lookup(daily_history, [key, "_day"])
        .join(dated_df, "left")
        .select(*df.columns, "_entry.*")
    )
