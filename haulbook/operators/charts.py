"""Convert liquid levels to barrels using each tank's calibration (strapping) charts."""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.distributed.joins import skew_join
from haulbook.distributed.merge import as_struct
from haulbook.distributed.ordered import as_of_join, group_limit, with_previous_row
from haulbook.sources.scratch import materialize

# Maximum number of points, across all of a tank's charts, that can be packed into arrays.
_MAX_PACKED_POINTS = 4095

# A chart point as (inches, barrels).
_Point = tuple[Column, Column]


def get_valid_chart_points(strapping: DataFrame) -> DataFrame:
    """Return strapping rows with non-null ``barrels``; a chart with none is treated as missing."""
    return strapping.filter(F.isnotnull("barrels")).select(
        "tank_id", F.col("effective_date").alias("chart_date"), "inches", "barrels"
    )


def summarize_charts(points: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per chart, with an inclusive ``valid_to`` (null for a tank's latest)."""
    next_chart_date = F.lead("chart_date").over(
        Window.partitionBy("tank_id").orderBy("chart_date")
    )
    charts = points.groupBy("tank_id", "chart_date").agg(*aggregates)
    return charts.withColumn("valid_to", F.date_sub(next_chart_date, 1))


def is_chart_effective() -> Column:
    """Return whether a row of ``summarize_charts`` is effective on ``record_date``."""
    record_date = F.col("record_date")
    return record_date.between(F.col("chart_date"), F.coalesce("valid_to", record_date))


def _interpolate(height: Column, lower: _Point, upper: _Point) -> Column:
    """Linearly interpolate the volume between two chart points; null if a needed one is missing."""
    (low, low_barrels), (high, high_barrels) = lower, upper
    increment = F.try_divide((height - low) * (high_barrels - low_barrels), high - low)
    return F.when(height == low, low_barrels).otherwise(low_barrels + increment)


class VolumeConverter(Protocol):
    """Interface for converting a load's closing gauges to barrels."""

    def tank_volume(self, readings: DataFrame, **heights: str) -> DataFrame:
        """Add a volume column for each ``barrels_column="height_column"`` argument."""


def volume_converter_name(converter: VolumeConverter | None) -> str:
    """Return the converter name to record for a run, which is stable across processes."""
    return getattr(converter, "name", type(converter).__qualname__) if converter else ""


class SiteRule:
    """A site-specific rule that converts a closing gauge to barrels without calibration charts.

    Args:
        rule: Returns barrels or null from the columns ``tank_id``, ``record_date``, ``close_feet``,
            ``close_inch`` and ``close_numer``. It may be any column expression or a UDF.
        tank_lookup: Extra columns the rule can reference, with at most one row per ``tank_id``.
    """

    def __init__(
        self, rule: Callable[..., Column], tank_lookup: DataFrame | None = None
    ) -> None:
        self._rule = rule
        self._per_tank = tank_lookup
        self.name = getattr(rule, "__qualname__", type(rule).__qualname__)

    def tank_volume(self, readings: DataFrame, **heights: str) -> DataFrame:
        """Apply the rule to the closing gauge, adding the single column named in ``heights``."""
        (barrels_col,) = heights
        if self._per_tank is not None:
            readings = skew_join(readings, self._per_tank, ["tank_id"], "left")
        input_cols = (
            "tank_id",
            "record_date",
            "close_feet",
            "close_inch",
            "close_numer",
        )
        return readings.withColumn(
            barrels_col, self._rule(*map(F.col, input_cols)).cast("double")
        )


class Charts:
    """A reusable volume converter backed by a strapping table.

    Each lookup is O(log n) in the chart size. Charts normally have a few hundred points, so each
    is packed into arrays, attached with one join and binary searched in generated code. If a tank
    has too many points to pack, its readings are as-of joined to chart segments instead.
    """

    def __init__(self, strapping: DataFrame) -> None:
        points = get_valid_chart_points(strapping)
        limit = min(_MAX_PACKED_POINTS, group_limit(points.sparkSession))
        point_counts = points.groupBy("tank_id").count()
        max_count = point_counts.agg(F.max("count")).first()[0] or 0
        self._halvings = min(max_count, limit).bit_length()
        self._all_packed = max_count <= limit
        self._points = points.withColumn("_packed", F.lit(True))
        if not self._all_packed:
            pack_flags = point_counts.select(
                "tank_id", (F.col("count") <= limit).alias("_packed")
            )
            self._points = skew_join(points, pack_flags, ["tank_id"])

    def tank_volume(self, readings: DataFrame, **heights: str) -> DataFrame:
        """Add ``chart_date`` and a volume column for each ``barrels_column="height_column"``.

        Uses the tank's latest chart effective on or before ``record_date``, interpolating between
        its points. Heights outside the chart's range yield null, with no fallback to older charts.
        """
        point = F.when(F.col("_packed"), F.struct("inches", "barrels"))
        charts = summarize_charts(
            self._points, F.sort_array(F.collect_list(point)).alias("points")
        )
        charts = charts.selectExpr(
            "tank_id",
            "chart_date",
            "valid_to",
            "points.inches AS _x",
            "points.barrels AS _y",
        )
        df = skew_join(
            readings, charts, ["tank_id"], "left", where=is_chart_effective()
        )
        df = self._by_bisection(df, heights).withColumn(
            "_unpacked", F.expr("size(_x) <=> 0")
        )
        df = df.drop("_x", "_y", "valid_to")
        if not self._all_packed:
            df = materialize(df, "readings")
            segment_volumes = self._by_segments(df.filter("_unpacked"), heights)
            df = df.filter("NOT _unpacked").unionByName(segment_volumes)
        return df.drop("_unpacked")

    def _by_bisection(self, df: DataFrame, heights: dict[str, str]) -> DataFrame:
        """Compute volumes by binary search over the packed chart arrays.

        Each output column first holds the number of points at or below its height, then the volume.
        """

        def get_point(index: Column) -> _Point:
            return F.get("_x", index), F.get("_y", index)

        def advance(count: Column, height: str, step: int) -> Column:
            can_advance = F.get("_x", count + (step - 1)) <= F.col(height)
            return F.when(can_advance, count + step).otherwise(count)

        df = df.withColumns(dict.fromkeys(heights, F.lit(0)))
        for power in reversed(range(self._halvings)):
            df = df.withColumns(
                {
                    name: advance(F.col(name), height, 1 << power)
                    for name, height in heights.items()
                }
            )
        volumes = {
            name: _interpolate(
                F.col(height), get_point(F.col(name) - 1), get_point(F.col(name))
            )
            for name, height in heights.items()
        }
        # The generator blocks predicate pushdown. A filter on a volume would otherwise be rewritten
        # in terms of the chart arrays, tripling in size with every binary search step.
        df = df.withColumn("_volumes", F.explode_outer(F.array(as_struct(volumes))))
        volume_cols = {name: F.col("_volumes")[name] for name in heights}
        return df.withColumns(volume_cols).drop("_volumes")

    def _by_segments(self, df: DataFrame, heights: dict[str, str]) -> DataFrame:
        chart_key = ["tank_id", "chart_date"]
        points = with_previous_row(
            self._points.filter("NOT _packed"), chart_key, ["inches"], ["barrels"]
        )
        segments = points.select(
            *chart_key, F.struct("inches", "barrels", "previous").alias("_top")
        )
        lower, upper = (
            (F.col(f"{end}.inches"), F.col(f"{end}.barrels"))
            for end in ("_top.previous", "_top")
        )
        for name, height in heights.items():
            level = F.col(height)
            df = as_of_join(df, segments, chart_key, level, "_top", forward=True)
            volume = F.when(level == upper[0], upper[1]).otherwise(
                _interpolate(level, lower, upper)
            )
            df = df.withColumn(name, volume).drop("_top")
        return df
