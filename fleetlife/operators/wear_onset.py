"""When an engine's sensors leave the range of young engines and stay outside.

A reading is reduced to two sets of sensors, each a number with one bit for a
sensor and side: those outside their range, and those that could be judged.
Runs of values outside are then counted for all sensors at once with bit operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.operators.regimes import regime
from fleetlife.schema import SENSOR_COLUMNS

#: Engines up to this cycle are young; a value this many usual departures from the middle is outside.
YOUNG, OUTSIDE = 50, 5.0
#: Cycles of an engine that are read in one piece.
BLOCK = 65_536
#: Bits of the lower side stand this far above those of the upper one.
LOW = len(SENSOR_COLUMNS)


def _finite(x: Column) -> Column:
    x = x.cast("double")
    return F.when(F.abs(x) < float("inf"), x)


def exact_medians(counts: DataFrame, keys: list[str]) -> DataFrame:
    """The median of ``v`` for each of a bounded number of ``keys``, each value counted ``n`` times.

    Of an even number of values it is the mean of the middle two.
    """
    so_far = Window.partitionBy(*keys).orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("total"))
    placed = counts.select("*", (2 * F.sum("n").over(so_far)).alias("twice")).join(F.broadcast(totals), keys)
    lower, upper = (F.min(F.when(F.col("twice") >= F.col("total") + k, F.col("v"))) for k in (0, 1))
    return placed.groupBy(*keys).agg(((lower + upper) / 2).alias("median"))


def young_ranges(history: DataFrame) -> DataFrame:
    """For each regime the ``middle`` and usual departure (``spread``) of every sensor of young engines.

    Both are exact medians.  One row for each regime seen, at most six; a
    sensor without finite values has NULL in both.
    """
    keys = ["regime", "sensor"]
    values = F.explode(F.array(*(F.struct(F.lit(i).alias("sensor"), _finite(F.col(c)).alias("v")) for i, c in enumerate(SENSOR_COLUMNS))))
    young = history.where(F.col("cycle").between(1, YOUNG)).select(regime().alias("regime"), values.alias("value")).where("regime > 0").select("regime", "value.*")
    counts = young.where("v IS NOT NULL").groupBy(*keys, "v").agg(F.count("*").alias("n"))
    middle = exact_medians(counts, keys).withColumnRenamed("median", "middle")
    away = counts.join(F.broadcast(middle), keys).groupBy(*keys, F.abs(F.col("v") - F.col("middle")).alias("v")).agg(F.sum("n").alias("n"))
    both = middle.join(exact_medians(away, keys).withColumnRenamed("median", "spread"), keys)
    levels = both.groupBy("regime").agg(F.map_from_entries(F.collect_list(F.struct("sensor", F.struct("middle", "spread")))).alias("levels"))
    every = [F.try_element_at("levels", F.lit(i)) for i in range(LOW)]
    return levels.select("regime", *(F.array(*(level[c] for level in every)).alias(c) for c in ("middle", "spread")))


def outside_range(readings: DataFrame, ranges: DataFrame) -> DataFrame:
    """id, cycle and seq of each reading in a known regime, with the sensors ``outside`` their range and those ``judged``."""
    known = readings.where("id IS NOT NULL AND cycle >= 1").withColumn("regime", regime()).where("regime > 0").join(F.broadcast(ranges), "regime", "left")
    outside, judged = [], []
    for i, c in enumerate(SENSOR_COLUMNS):
        away, limit = _finite(F.col(c)) - F.col("middle")[i], OUTSIDE * F.col("spread")[i]
        usable = away.isNotNull() & (limit > 0)
        judged.append(F.when(usable, F.lit(1 << i | 1 << i + LOW)).otherwise(F.lit(0)).cast("bigint"))
        outside.append(F.when(usable & (away > limit), F.lit(1 << i)).when(usable & (-away > limit), F.lit(1 << i + LOW)).otherwise(F.lit(0)).cast("bigint"))
    return known.select("id", "cycle", "seq", *(reduce(Column.bitwiseOR, bits).alias(name) for name, bits in (("outside", outside), ("judged", judged))))


_RUNS = "struct<r1:bigint,r2:bigint,r3:bigint,r4:bigint,cycle:int,found:bigint>"


def _runs(r1: Column, r2: Column, r3: Column, r4: Column, cycle: Column, found: Column) -> Column:
    """Sensors with at least 1 to 4 values outside in a row, and the first cycle with a fifth and its sensors."""
    return F.struct(*(x.alias(name) for x, name in zip((r1, r2, r3, r4, cycle, found), ("r1", "r2", "r3", "r4", "cycle", "found"), strict=True))).cast(_RUNS)


def _follow(readings: Column, start: Column) -> Column:
    """The runs after ``readings``, in the order of their cycles."""

    def step(s: Column, x: Column) -> Column:
        out, skipped = x["outside"], F.bitwise_not(x["judged"])
        fifth = s["r4"].bitwiseAND(out)
        first = s["cycle"].isNull() & (fifth != 0)
        longer = [before.bitwiseAND(out).bitwiseOR(s[f"r{k}"].bitwiseAND(skipped)) for k, before in enumerate((F.lit(-1).cast("bigint"), s["r1"], s["r2"], s["r3"]), start=1)]
        return _runs(*longer, F.when(first, x["cycle"]).otherwise(s["cycle"]), F.when(first, fifth).otherwise(s["found"]))

    return F.aggregate(readings, start, step)


def _joined(s: Column, block: Column) -> Column:
    """The runs at the end of ``block``, which counted from nothing, had it begun with ``s``."""
    unbroken, t = F.bitwise_not(block["broken"]), block["end"]
    runs = []
    for k in range(1, 5):
        both = [s[f"r{k}"], *(s[f"r{k - j}"].bitwiseAND(t[f"r{j}"]) for j in range(1, k))]
        runs.append(t[f"r{k}"].bitwiseOR(unbroken.bitwiseAND(reduce(Column.bitwiseOR, both))))
    return _runs(*runs, F.lit(None), F.lit(None))


def wear_onsets(outside: DataFrame) -> DataFrame:
    """For each engine the first ``cycle`` that completes five values in a row on one side of a sensor's range.

    Takes rows of ``outside_range``.  Of rows with the same id and cycle the first
    one sent counts; the order of rows is of no matter.  Values that can't be
    judged are passed over.  Of several sensors at that cycle, the first is named.
    Long-lived engines are read in blocks, each starting from the runs before it.
    """
    once = outside.groupBy("id", "cycle").agg(F.min_by(F.struct("outside", "judged"), "seq").alias("x")).select("id", "cycle", "x.*").where("judged != 0")
    blocks = once.groupBy("id", F.floor(F.col("cycle") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("cycle", "outside", "judged"))).alias("readings"), F.bit_or(F.col("judged").bitwiseAND(F.bitwise_not("outside"))).alias("broken")
    )
    # A value on the one side ends a run on the other, which ``judged`` covers with both bits.
    none = _runs(*(F.lit(0),) * 4, F.lit(None), F.lit(None))
    ends = blocks.withColumn("end", _follow(F.col("readings"), none))
    earlier = F.collect_list(F.struct("end", "broken")).over(Window.partitionBy("id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    placed = ends.withColumn("earlier", earlier)
    whole = F.when(F.size("earlier") == 0, F.col("end")).otherwise(_follow(F.col("readings"), F.aggregate("earlier", none, _joined)))
    first = placed.select("id", whole.alias("w")).where("w.cycle IS NOT NULL").groupBy("id").agg(F.min(F.struct("w.cycle", "w.found")).alias("w"))
    sides = F.col("w.found").bitwiseOR(F.shiftright("w.found", LOW)).bitwiseAND(F.lit((1 << LOW) - 1))
    lowest = sides.bitwiseAND(-sides)
    return first.select(
        "id", "w.cycle", F.concat(F.lit("s"), (F.round(F.log2(lowest)) + 1).cast("int")).alias("sensor"), F.when(F.col("w.found").bitwiseAND(lowest) != 0, "high").otherwise("low").alias("side")
    )
