"""Join per-group or per-document metadata back to the source rows.

Statistics collected here only select the join strategy. Every strategy returns the same result as a plain join.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.sources.inputs import create_small_dataframe

MAX_BROADCAST_IDS = 1_000_000

# Groups with at most this many rows are never split into salt buckets.
_LEAST_PIECE_ROWS = 128


class Groups:
    """Skew-aware joins against a materialized table with one row per key and its group size in ``n_members``.

    A key is hot if its group exceeds half the average shuffle partition size. The number of hot keys is
    therefore less than twice the partition count, and only a hash and a salt bucket count are broadcast for each.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self.table = table
        self.keys = list(keys)
        total_members, max_group_size = table.agg(
            F.sum("n_members"), F.max("n_members")
        ).first()
        self.n_members = total_members or 0
        n_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._piece_rows = max(self.n_members / (2 * n_partitions), _LEAST_PIECE_ROWS)
        self._any_hot = (max_group_size or 0) > self._piece_rows

    def attach(self, members: DataFrame, salt_column: str) -> DataFrame:
        """Inner-join members to their groups, salting hot keys with a hash of ``salt_column`` to reduce skew."""
        if not self._any_hot:
            return members.join(self.table, self.keys)
        salted = self._with_pieces(members).withColumn(
            "_piece", F.pmod(F.xxhash64(salt_column), "_pieces")
        )
        replicated = self._with_pieces(self.table).withColumn(
            "_piece", F.expr("explode(sequence(0L, _pieces - 1))")
        )
        return (
            salted.drop("_pieces")
            .join(replicated.drop("_pieces"), [*self.keys, "_piece"])
            .drop("_piece")
        )

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        # Hash collisions only affect the salt bucket count; the join still compares the actual keys.
        key_hash = F.xxhash64(*self.keys).alias("_route")
        hot_keys = (
            self.table.filter(F.col("n_members") > self._piece_rows)
            .groupBy(key_hash)
            .agg(F.ceil(F.max("n_members") / self._piece_rows).alias("_pieces"))
        )
        return (
            df.select("*", key_hash)
            .join(F.broadcast(hot_keys), "_route", "left")
            .fillna(1, ["_pieces"])
            .drop("_route")
        )


def join_by_id(
    docs: DataFrame, notes: DataFrame, how: str = "inner", weight: str = "1"
) -> DataFrame:
    """Join documents to a narrow, materialized metadata table on ``doc_id``, preserving their column order.

    ``notes`` is broadcast if it has at most ``MAX_BROADCAST_IDS`` rows, which avoids shuffling the text.
    Larger tables use a shuffle join. For variable-length rows, the SQL expression ``weight`` sets how
    much each row counts towards the limit.
    """
    should_broadcast = (
        notes.selectExpr(f"sum({weight})").first()[0] or 0
    ) <= MAX_BROADCAST_IDS
    joined = docs.join(F.broadcast(notes) if should_broadcast else notes, "doc_id", how)
    column_names = dict.fromkeys([*docs.columns, *joined.columns])
    return joined.select(*(f"`{name.replace('`', '``')}`" for name in column_names))


def compute_partition_offsets(df: DataFrame, partition_column: str) -> DataFrame:
    """Return a broadcast-hinted table of partition IDs, with the total rows in preceding partitions as ``start``."""
    counts = dict(sorted(df.groupBy(partition_column).count().collect()))
    offsets = zip(counts, accumulate(counts.values(), initial=0))
    return F.broadcast(
        create_small_dataframe(
            df.sparkSession, offsets, f"{partition_column} int, start long"
        )
    )
