"""Left joins on composite keys, null-safe where asked, and a skew-salted fan-out join.

The fan-out join is the heart of the preparation job: each base row meets every matching row of several side tables,
so one recipient-year with ``c`` base rows and ``u``, ``s`` side rows yields ``c * u * s`` rows. A plain shuffle join
sends all of a key's rows to one task, and a single hot key would then produce a third of the output in one task. The
salted join divides such a key's rows, of the base and of every side, into parts, and makes one cell for each combination
of parts. A row goes to all cells of its own part, so every combination of rows meets in exactly one cell. Splitting all
inputs keeps the copies few: with one input split alone, each part would need all rows of the others. Row counts per
key come from partial aggregations, so a hot key costs nothing extra to count.

The inputs of the join are small next to its output, so adaptive execution, sizing partitions by their input, would
merge the cells into a handful of tasks and undo the salting. The join therefore fixes its own partition count from the
known output size and hash-partitions every input on one struct column, ``(keys, cell)``: all joins of the chain share that
partitioning, adaptive execution leaves an explicit count alone, and the growing product is never shuffled again.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidlens.session import cut_lineage

SALT = "_salt"
CELL = "_cell"
_PARTS = "_parts"

# Cells are dealt to tasks by hash; smaller cells make the tasks' shares more even.
CELLS_PER_TASK = 4
# The rows per task grow with the output beyond this many tasks, which keeps the task count schedulable.
MAX_TASKS = 20_000
# Largest per-key table that is broadcast (one key and a few ints per row: a few tens of MB at most).
BROADCAST_MAX_KEYS = 500_000


def _key_condition(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]],
                   null_safe: Sequence[str]) -> Column:
    parts = []
    for lk, rk in pairs:
        parts.append(left[lk].eqNullSafe(right[rk]) if lk in null_safe else left[lk] == right[rk])
    return reduce(lambda a, b: a & b, parts)


def left_join(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: Sequence[str] = ()) -> DataFrame:
    """``left`` left-joined with ``right`` on equal ``keys``; keys in ``null_safe`` also match null to null.

    Every pair of matching rows is kept, a left row without a match gets one row of nulls, and the result has the
    left key columns once. Non-key columns of the two sides must not clash.
    """
    renamed = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    condition = _key_condition(left, renamed, [(k, f"_r_{k}") for k in keys], null_safe)
    return left.join(renamed, condition, "left").drop(*[f"_r_{k}" for k in keys])


def key_counts(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _part_counts(counts: Sequence[Column], budget: float) -> Column:
    """How many parts each input's rows of a key are divided into, so that a cell holds about ``budget`` output rows.

    All inputs get parts of at most the same size. An input with fewer rows stays whole and leaves its share of the budget
    to the larger ones, hence the walk from the smallest count to the largest.
    """
    sizes = F.array_sort(F.array(*[F.greatest(c, F.lit(1)).cast("double") for c in counts]))
    start = F.struct(F.lit(float(budget)).alias("left"), F.lit(float(len(counts))).alias("inputs"))

    def step(acc: Column, n: Column) -> Column:
        fits = n <= F.pow(acc["left"], 1 / acc["inputs"])
        return F.struct(F.when(fits, acc["left"] / n).otherwise(acc["left"]).alias("left"),
                        F.when(fits, acc["inputs"] - 1).otherwise(acc["inputs"]).alias("inputs"))

    size = F.aggregate(sizes, start, step, lambda acc: F.when(acc["inputs"] > 0, F.pow(acc["left"], 1 / F.greatest(acc["inputs"], F.lit(1.0)))))
    return F.array(*[F.when(c > size, F.ceil(c / size)).otherwise(1).cast("long") for c in counts])


def _cells_of(row_hash: Column, i: int, inputs: int) -> Column:
    """All cells that hold a row's part of input ``i``: cells are numbered with one digit per input, and digit ``i`` is fixed."""
    parts = [F.col(_PARTS)[j] for j in range(inputs)]
    below = reduce(lambda a, b: a * b, parts[:i], F.lit(1).cast("long"))
    above = reduce(lambda a, b: a * b, parts[i + 1 :], F.lit(1).cast("long"))
    own = F.pmod(row_hash, parts[i])
    return F.transform(F.sequence(F.lit(0).cast("long"), below * above - 1),
                       lambda n: F.floor(n / below).cast("long") * below * parts[i] + own * below + n % below)


def salted_fanout_join(
    base: DataFrame,
    sides: Sequence[DataFrame],
    keys: Sequence[str],
    null_safe: Sequence[str] = (),
    rows_per_task: int = 1_000_000,
) -> DataFrame:
    """``base`` left-joined with each of ``sides`` in turn on ``keys``, the same rows as chained :func:`left_join`.

    A key with ``c`` base rows and ``n_i`` rows in side ``i`` yields ``c * prod(max(n_i, 1))`` rows. Keys whose output
    exceeds ``rows_per_task`` are divided into cells by hashes of their rows; a row's part is a function of its values, so
    a recomputed task after a lost executor makes the same cells. The result has one partition per ``rows_per_task`` rows;
    beyond ``MAX_TASKS`` partitions, that number grows with the output.
    """
    strict = [k for k in keys if k not in null_safe]
    inputs = len(sides) + 1
    counts = key_counts(base, keys, "_n0")
    side_counts = [key_counts(side, keys, f"_n{i + 1}") for i, side in enumerate(sides)]
    stats = reduce(lambda acc, sc: left_join(acc, sc, keys, null_safe), side_counts, counts)
    names = [f"_n{i}" for i in range(inputs)]
    # One row per key: tiny next to the inputs, and reused by the base and every side, so it is computed once.
    stats = cut_lineage(stats.select(*keys, *[F.coalesce(n, F.lit(0)).alias(n) for n in names]))
    product = reduce(lambda a, b: a * b, [F.greatest(F.col(n), F.lit(1)).cast("double") for n in names])
    summary = stats.agg(F.count(F.lit(1)).alias("keys"), F.sum(product).alias("rows"), *[F.sum(n).alias(n) for n in names]).first()
    total = summary["rows"] or 0.0
    budget = max(rows_per_task, total / MAX_TASKS)
    partitions = max(1, math.ceil(total / budget))
    stats = stats.select(*keys, _part_counts([F.col(n) for n in names], budget / CELLS_PER_TASK).alias(_PARTS),
                         *[(F.col(n) > 0).alias(f"_has{i}") for i, n in enumerate(names) if i])
    # Every base and side row needs its key's part counts: ship the per-key table to each task when its row count
    # is proven small, otherwise join it by shuffle like any other table.
    if summary["keys"] <= BROADCAST_MAX_KEYS:
        stats = F.broadcast(stats)

    # Struct equality treats null fields as equal, which gives the null-safe match of the keys. Both sides carry
    # exactly this type, so the join compares the partitioning columns themselves and adds no exchange.
    cell_type = T.StructType([T.StructField(k, base.schema[k].dataType, True) for k in keys]
                             + [T.StructField(SALT, T.LongType(), True)])

    def cell() -> Column:
        return F.struct(*[F.col(k) for k in keys], F.col(SALT)).cast(cell_type)

    row_hash = F.xxhash64(*[F.col(c) for c in base.columns])
    # A base row with a null strict key has no part counts and matches nothing; spreading it by its hash keeps
    # many such rows from meeting in one task.
    cells = F.coalesce(_cells_of(row_hash, 0, inputs), F.array(F.pmod(row_hash, F.lit(partitions)).cast("long")))
    out = (
        left_join(base, stats, keys, null_safe)
        .withColumn(SALT, F.explode(cells))
        .withColumn(CELL, cell())
        .drop(_PARTS, SALT)
        .repartition(partitions, CELL)
    )
    renamed_stats = stats.select(*[F.col(k).alias(f"_s_{k}") for k in keys], _PARTS)
    # The side with the most rows comes last: only that join then makes the whole output, row by row, and nothing after it
    # has to take in and compare those rows again.
    for i, side in sorted(enumerate(sides, 1), key=lambda numbered: summary[f"_n{numbered[0]}"] or 0):
        if strict:
            side = side.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in strict]))
        side_cell, hit, has = f"{CELL}{i}", f"_hit{i}", f"_has{i}"
        cond = _key_condition(side, renamed_stats, [(k, f"_s_{k}") for k in keys], keys)
        replicated = (
            side.join(renamed_stats, cond, "inner")
            .drop(*[f"_s_{k}" for k in keys])
            .withColumn(SALT, F.explode(_cells_of(F.xxhash64(*[F.col(c) for c in side.columns]), i, inputs)))
            .withColumn(side_cell, cell())
            .drop(*keys, SALT, _PARTS)
            .withColumn(hit, F.lit(True))
            .repartition(partitions, side_cell)
        )
        joined = out.join(replicated, out[CELL] == replicated[side_cell], "left")
        # A cell can lack side rows that the key has in other cells; only a key without any keeps unmatched rows.
        out = joined.where(F.col(hit).isNotNull() | ~F.coalesce(has, F.lit(False))).drop(side_cell, hit, has)
    return out.select(*base.columns, *[c for side in sides for c in side.columns if c not in keys])
