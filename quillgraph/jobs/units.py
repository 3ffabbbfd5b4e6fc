"""Collaboration metrics within and between organizational units (schools and centers)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgraph.graph.model import ENDPOINT_COLUMNS, Graph, symmetrize_edges
from quillgraph.jobs.collaborations import get_staff_pairs
from quillgraph.jobs.common import load_cleaned_staff, load_name_cleaner
from quillgraph.jobs.repository import paths_in
from quillgraph.operators.ranking import value_with_max_weight
from quillgraph.plans.workspace import stash
from quillgraph.registry import job
from quillgraph.sources.catalog import DataSource, read_table

NO_UNIT = "(none)"


@job
def unit_collaboration_report(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute intra-unit and inter-unit co-authorship metrics for each school and center.

    A pair is two staff members with a joint paper on a profile. ``inside_pairs`` have both members in the unit and
    ``outside_pairs`` have one. ``unconnected`` counts members with no intra-unit pair, ``density`` is the fraction of
    possible intra-unit pairs that exist, and ``partner_unit`` is the other unit with the most shared pairs.
    """
    members = stash(get_staff_units(spark, data))
    pairs = get_staff_pairs(spark, data, members).toDF(*ENDPOINT_COLUMNS)
    triplets = stash(
        Graph(
            members.withColumnRenamed("name", "id"), symmetrize_edges(pairs)
        ).triplets("unit")
    )
    is_same_unit = F.col("src_unit") == F.col("dst_unit")
    unit_pair_counts = triplets.groupBy("src_unit", "dst_unit").agg(
        F.count("*").alias("ends"), F.count_distinct("src").alias("people")
    )
    intra_unit = unit_pair_counts.where(is_same_unit).selectExpr(
        "src_unit AS unit", "ends div 2 AS inside_pairs", "people"
    )
    inter_unit = (
        unit_pair_counts.where(~is_same_unit)
        .groupBy(F.col("src_unit").alias("unit"))
        .agg(
            F.sum("ends").alias("outside_pairs"),
            value_with_max_weight("dst_unit", "ends").alias("partner_unit"),
        )
    )
    unit_sizes = members.groupBy("unit").agg(F.count("*").alias("members"))
    return (
        unit_sizes.join(intra_unit, "unit", "left")
        .join(inter_unit, "unit", "left")
        .fillna(0)
        .selectExpr(
            "unit",
            "members",
            "inside_pairs",
            "outside_pairs",
            "members - people AS unconnected",
            "try_divide(inside_pairs, members * (members - 1) / 2) AS density",
            "partner_unit",
        )
    )


def get_staff_units(spark: SparkSession, data: DataSource) -> DataFrame:
    """Map each cleaned staff ``name`` to a ``unit``: the faculty path with most of their deposits, first on ties."""
    deposits = read_table(spark, data, "repository_records").dropna(subset="id_code")
    deposit_units = deposits.select(
        F.col("research_name").alias("name"),
        "id_code",
        F.explode(paths_in("faculties")),
    )
    primary_units = (
        load_name_cleaner(spark, data)
        .clean(deposit_units.toDF("name", "id_code", "unit"), "name")
        .groupBy("name", "unit")
        .agg(F.count_distinct("id_code").alias("deposits"))
        .groupBy("name")
        .agg(value_with_max_weight("unit", "deposits").alias("unit"))
    )
    return (
        load_cleaned_staff(spark, data)
        .select("name")
        .join(primary_units, "name", "left")
        .fillna(NO_UNIT, "unit")
    )
