"""Bed inventory: one row per active bed on a floor with its open capacity attributes.

A bed that never had an attribute is listed with '', while a bed whose attributes have all ended
drops out. Beds are grouped by their display names, not by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.operators.merge import sorted_text
from chartwise.sources.tables import Tables

BED_KEYS = ["organization", "building", "floor_level", "nurse_unit", "room", "bed"]


def bed_attributes_frames(location: DataFrame, floor: str = "1st Floor") -> DataFrame:
    beds = location.filter(
        (F.col("delete_ind") == F.lit(False)) & (F.col("active_ind") == 1)
        & (F.col("location_type") == "Bed") & (F.col("floor_display") == floor)
    ).select(
        F.col("institution_display").alias("organization"), F.col("building_display").alias("building"),
        F.col("floor_display").alias("floor_level"), F.col("unit_display").alias("nurse_unit"),
        F.col("room_display").alias("room"), F.col("bed_display").alias("bed"),
        F.explode_outer("attributes").alias("attribute"),
    )
    open_rows = beds.filter(F.col("attribute.end_dttm").isNull()).withColumn("display", F.col("attribute.display"))
    return open_rows.groupBy(*BED_KEYS).agg(
        sorted_text("display", ", ").alias("location_attributes")
    ).orderBy(*[F.col(k).asc_nulls_last() for k in BED_KEYS])


def bed_attributes(spark: SparkSession, root: str, floor: str = "1st Floor") -> DataFrame:
    """Active, undeleted beds on ``floor`` with their open attributes merged into one text."""
    return bed_attributes_frames(Tables(spark, root).location, floor)
