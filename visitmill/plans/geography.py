"""Geographic breakdowns of traffic and revenue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    create_map,
    desc,
    grouping_id,
    lit,
    to_json,
    when,
)

from visitmill.functions.measures import n_buying, n_sessions, total
from visitmill.operators.extract import select_fields, with_defaults
from visitmill.operators.frequencies import top_values_per_field
from visitmill.operators.joins import skew_aware_left_join
from visitmill.operators.ordering import top_k_per_group
from visitmill.operators.rollups import GEO_LEVELS, aggregate_by_geo
from visitmill.plans.exploration import ALL, GEO_COLUMNS, TOP_VALUES
from visitmill.runtime import checkpoint
from visitmill.sources.storage import claim_output_folder, write_tables
from visitmill.sources.tables import read_sessions

TOP_K_BY_GEO_LEVEL = {"country": 5, "continent": 5, "subContinent": 10}
GEO_HIERARCHY = ("continent", "sub_continent", "country", "region", "city")


def geo_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, purchases and mean revenue for each country, continent and subcontinent."""
    return aggregate_by_geo(
        select_fields(read_sessions(spark, data_dir), *GEO_LEVELS, "revenue")
    )


def top_geos_by_sessions(geo_summary: DataFrame) -> DataFrame:
    """Return the top ``TOP_K_BY_GEO_LEVEL`` locations at each level, ranked by session count rather than revenue."""
    order_by = [desc("n_sessions"), "place"]
    ranked = top_k_per_group(
        geo_summary, "level", order_by, max(TOP_K_BY_GEO_LEVEL.values()), "place_rank"
    )
    top_k_by_level = create_map(
        *(lit(item) for entry in TOP_K_BY_GEO_LEVEL.items() for item in entry)
    )
    return ranked.filter(col("place_rank") <= top_k_by_level[col("level")])


def top_geo_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all metrics for the top countries, continents and subcontinents by sessions, without writing output."""
    return top_geos_by_sessions(geo_revenue_summary(spark, data_dir))


def geography_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the geography stage: write and return the top locations, and write each geo field's most frequent values."""
    geo_summary = checkpoint(
        aggregate_by_geo(
            select_fields(read_sessions(spark, data_dir), *GEO_COLUMNS, "revenue"),
            GEO_COLUMNS,
        )
    )
    counts = geo_summary.selectExpr(
        "level AS field", "place AS value_text", "n_sessions"
    )
    tables = {
        "ranked_places": top_geos_by_sessions(geo_summary).drop("n_recorded"),
        "top_place_values": top_values_per_field(counts, TOP_VALUES),
    }
    return write_tables(
        spark, tables, claim_output_folder(spark, out_dir, "geography_report")
    )["ranked_places"]


def geo_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic and revenue from city to grand total, with each location's share of its parent's sessions."""
    sessions = with_defaults(
        select_fields(read_sessions(spark, data_dir), *GEO_HIERARCHY, "revenue"),
        texts=GEO_HIERARCHY,
    )
    measures = ("n_sessions", "n_buying", "revenue")
    # Pre-aggregate by city so the rollup expands city rows rather than session rows.
    city_totals = sessions.groupBy(*GEO_HIERARCHY).agg(
        n_sessions(), n_buying(), total("revenue").alias("revenue")
    )
    geo_rollup = checkpoint(
        city_totals.rollup(*GEO_HIERARCHY).agg(
            (len(GEO_HIERARCHY) - bit_count(grouping_id())).alias("depth"),
            *(F.sum(measure).alias(measure) for measure in measures),
        )
    )

    def hierarchy_key(prefix_length: Column) -> Column:
        return when(
            prefix_length >= 0,
            to_json(F.slice(array(*GEO_HIERARCHY), 1, prefix_length)),
        )

    depth = col("depth")
    parents = geo_rollup.filter(depth < len(GEO_HIERARCHY)).select(
        hierarchy_key(depth).alias("parent"), col("n_sessions").alias("parent_sessions")
    )
    joined = skew_aware_left_join(
        geo_rollup.withColumn("parent", hierarchy_key(depth - 1)),
        parents,
        ["parent"],
        spread_by=GEO_HIERARCHY,
    )
    share = col("n_sessions") / col("parent_sessions")
    return joined.fillna(ALL, GEO_HIERARCHY).select(
        "depth", *GEO_HIERARCHY, *measures, share.alias("parent_share")
    )
