"""Regional sales reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.functions.measures import ratio
from cratehouse.functions.text import UNKNOWN
from cratehouse.operators.windows import group_total, rank_in_group, share_of_group
from cratehouse.warehouse.star import Star


def region_ranking(
    star: Star, level: str = "region", measure: str = "amount"
) -> DataFrame:
    """Rank regions or states, depending on ``level``, by sales. Unknown locations are excluded."""
    return (
        star.totals([level])
        .where(F.col(level) != UNKNOWN)
        .withColumn("rank", rank_in_group(measure))
    )


def category_mix_by_region(star: Star, measure: str = "amount") -> DataFrame:
    """Return each category's regional and overall sales share. A difference indicates a regional preference."""
    overall_share = ratio(group_total(measure, ["category"]), group_total(measure))
    totals = star.totals(["region", "category"], [measure])
    return totals.withColumns(
        {"share": share_of_group(measure, ["region"]), "overall_share": overall_share}
    )


def run_region_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regions ranked by amount."""
    return region_ranking(Star.open(spark, data_dir))


def run_category_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's category mix with the overall mix."""
    return category_mix_by_region(Star.open(spark, data_dir))
