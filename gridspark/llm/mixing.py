"""Mix sources to target weights along a training curriculum.

Each source has a weight curve over training progress (0 to 1, linear between its points).  The
integral of the curve is the source's share of the token budget; inverting it tells at which
progress the source's n-th token is due.  Documents stand in a fixed pseudo-random order within
their source and take the progress at which their middle token is due; a source whose target
exceeds its size starts over, up to ``max_repeats`` times.  Sorting by progress gives the training
order.

No task ever holds a whole source: running sums are taken inside (source, slice) groups whose
number follows the row count, and slice totals give each group its offset.  The tables that a
single task orders have one row per source.

Null sources are a source of their own; documents without words are placed but take no tokens; a
source without words has target 0.  Repeated rows count as further documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SLICE = 50_000
SOURCE, SIZE, SLICE, HASH = "__mix_source", "__mix_size", "__mix_slice", "__mix_hash"
CURVE = "array<struct<progress:double,weight:double>>"


def rising_and_falling_weights(totals: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, for sources by name (null last); light sources fade, heavy ones grow.

    The mean of each curve over the whole training is the source's weight.
    """
    by_name = Window.orderBy(F.col(SOURCE).asc_nulls_last())
    weight = ((F.row_number().over(by_name) - 1) % 3 + 1).cast("double")
    tilt = (weight - 2) / 4
    points = F.array(
        F.struct(F.lit(0.0).alias("progress"), (weight * (1 - tilt)).alias("weight")),
        F.struct(F.lit(1.0).alias("progress"), (weight * (1 + tilt)).alias("weight")),
    )
    return totals.select("*", points.cast(CURVE).alias("curve"))


def _with_area(curve: Column) -> Column:
    """Points of a weight curve, each with the area under the curve so far and the slope behind it."""
    area = F.aggregate(
        F.sequence(F.lit(1), F.size(curve) - 1),
        F.array(F.lit(0.0)),
        lambda done, i: F.array_append(
            done,
            F.element_at(done, -1)
            + (F.get(curve, i)["progress"] - F.get(curve, i - 1)["progress"])
            * (F.get(curve, i)["weight"] + F.get(curve, i - 1)["weight"])
            / 2,
        ),
    )
    slope = F.transform(
        curve,
        lambda p, i: F.coalesce(
            F.try_divide(F.get(curve, i + 1)["weight"] - p["weight"], F.get(curve, i + 1)["progress"] - p["progress"]), F.lit(0.0)
        ),
    )
    return F.transform(
        curve,
        lambda p, i: F.struct(p["progress"].alias("progress"), p["weight"].alias("weight"), F.get(area, i).alias("area"), F.get(slope, i).alias("slope")),
    )


def _progress_at(points: Column, area: Column) -> Column:
    """The progress at which the area under the curve reaches ``area``."""
    p = F.element_at(F.filter(points, lambda x: x["area"] <= area), -1)
    rest = area - p["area"]
    root = F.sqrt(F.greatest(p["weight"] * p["weight"] + 2 * p["slope"] * rest, F.lit(0.0)))
    return p["progress"] + F.when(rest > 0, 2 * rest / (p["weight"] + root)).otherwise(0.0)


def source_targets(totals: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Add ``target`` to one row per source (size, curve): its share of all sizes, at most ``max_repeats`` sizes.

    What a capped source cannot take is shared among the others by weight until none is above its
    cap.  With sources ordered by cap per weight, those that end up capped come first, so one
    running sum finds the level at which the rest settle.
    """
    points = totals.withColumn("points", _with_area(F.col("curve")))
    points = points.withColumn("weight", F.element_at("points", -1)["area"]).withColumn("cap", F.col("source_size") * max_repeats)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col(SOURCE).asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(after)
    levels = points.withColumn("level", level).withColumn("capped", F.col("level") * F.col("weight") >= F.col("cap"))
    settled = F.min(F.when(~F.col("capped"), F.struct(F.col("cap") / F.col("weight"), F.col("level").alias("level")))).over(everything)["level"]
    target = F.when(F.col("capped"), F.col("cap").cast("double")).otherwise(settled * F.col("weight"))
    return levels.withColumn("target", target).select(SOURCE, "source_size", "target", "points")


def place_documents(docs: DataFrame, size: Column, source: str = "source", id_col: str = "doc_id",
                    weights=rising_and_falling_weights, max_repeats: int = 3) -> DataFrame:
    """``docs`` with its columns and a struct ``__mix``: size, source_size, target and positions.

    ``positions`` holds the training progress of each copy that the mix takes, earliest first; it is
    empty for documents left out.  ``weights`` adds a ``curve`` to one row per source.  The order
    depends on ids and sizes only, so reruns agree.
    """
    slices = max(8, docs.count() // ROWS_PER_SLICE)
    rows = docs.withColumn(SOURCE, F.col(source)).withColumn(SIZE, size).withColumn(HASH, F.xxhash64(F.col(id_col), F.lit("mix")))
    rows = rows.withColumn(SLICE, F.pmod(F.shiftright(HASH, 16), F.lit(slices)))
    parts = rows.groupBy(SOURCE, SLICE).agg(F.sum(SIZE).alias("part"))
    totals = parts.groupBy(SOURCE).agg(F.sum("part").alias("source_size"))
    earlier = Window.partitionBy(SOURCE).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(SOURCE, SLICE, F.coalesce(F.sum("part").over(earlier), F.lit(0)).alias("offset"))
    targets = source_targets(weights(totals), max_repeats)
    known = parts.alias("p").join(targets.alias("t"), F.col(f"p.{SOURCE}").eqNullSafe(F.col(f"t.{SOURCE}")))
    known = known.select(
        F.col(f"p.{SOURCE}").alias("__mix_s"), F.col(f"p.{SLICE}").alias("__mix_b"),
        F.struct("offset", "source_size", "target", "points").alias("__mix_known"),
    )
    inside = Window.partitionBy(SOURCE, SLICE).orderBy(HASH, id_col, SIZE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("__mix_end", F.sum(SIZE).over(inside))
    rows = rows.join(known, F.col(SOURCE).eqNullSafe(F.col("__mix_s")) & (F.col(SLICE) == F.col("__mix_b")))
    k = F.col("__mix_known")
    middle = k["offset"] + F.col("__mix_end") - F.col(SIZE) / 2
    copies = F.when(k["source_size"] > 0, F.ceil((k["target"] - middle) / k["source_size"])).otherwise(0)
    turns = F.sequence(F.lit(0), F.greatest(copies, F.lit(0)).cast("int"))
    turns = F.slice(turns, F.lit(1), F.size(turns) - 1)
    whole = F.element_at(k["points"], -1)["area"]
    positions = F.transform(turns, lambda e: _progress_at(k["points"], (middle + e * k["source_size"]) / k["target"] * whole))
    return rows.select(
        *(rows[c] for c in docs.columns),
        F.struct(F.col(SIZE).alias("size"), k["source_size"].alias("source_size"), k["target"].alias("target"), positions.alias("positions")).alias("__mix"),
    )


def training_order(placed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The placed documents as the model will see them: one row per copy, range-sorted by position."""
    columns = [c for c in placed.columns if c != "__mix"]
    copies = placed.select(*columns, F.explode("__mix.positions").alias("__mix_at"))
    return copies.orderBy("__mix_at", id_col).select(*columns)


def with_stored_order(docs: DataFrame, name: str = "position") -> DataFrame:
    """``docs``, as read from the Parquet files of a sorted table, with each row's place in that table as ``name``.

    Spark numbers the files in the order of the table but reads large ones first, so the rows
    themselves come in no useful order.  Positions count from 0 without gaps.
    """
    rows = docs.select("*", F.col("_metadata.file_name").alias("__mix_file"), F.col("_metadata.row_index").alias("__mix_row"))
    number = F.regexp_extract("__mix_file", r"^part-(\d+)", 1).try_cast("long")
    earlier = Window.orderBy(number, "__mix_file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("__mix_file").count().select("__mix_file", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__mix_before"))
    rows = rows.join(F.broadcast(files), "__mix_file")  # one row per file, and Spark's driver lists all files anyway
    return rows.select(*docs.columns, (F.col("__mix_before") + F.col("__mix_row")).alias(name))
