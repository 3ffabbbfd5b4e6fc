"""Incremental jobs that merge batches of listings into stored tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from quillgraph.functions.text import digest, is_blank, parse_non_negative_int
from quillgraph.jobs.collaborations import PAIR_KEY, deduplicate_author_lists, teams
from quillgraph.jobs.common import load_name_cleaner, with_paper_key
from quillgraph.jobs.papers import PROFILE_PAPER_KEY
from quillgraph.operators import audit
from quillgraph.operators.aliases import NameNormalizer
from quillgraph.operators.joins import lookup
from quillgraph.operators.pairs import pairs_by_first
from quillgraph.plans.workspace import releasing, stash
from quillgraph.registry import job
from quillgraph.sources.catalog import DataSource, read_table
from quillgraph.sources.store import KeyedTable, Outputs, merge_by_sum

CURRENT_PAPERS_SCHEMA = (
    "research_name string, paper string, citations bigint, scraped_at timestamp_ltz, "
    "first_loaded_on date, last_loaded_on date"
)
EDGES_SCHEMA = "name_a string, name_b string, papers bigint, citations bigint"
TEAMS_SCHEMA = "paper binary, names array<string>, citations bigint"


@job
def profile_papers_upsert(
    spark: SparkSession, data: DataSource, out_dir: str | None = None
) -> DataFrame:
    """Upsert the listings into the ``papers`` table in monthly batches, keeping the latest scrape per key.

    Rows without a title go to ``quarantine``. A batch is identified by its load month and a content hash,
    so a rerun with the same ``out_dir`` merges only incomplete, new or changed batches.
    """
    out = Outputs(spark, out_dir)
    table = KeyedTable(
        out["papers"], CURRENT_PAPERS_SCHEMA, PROFILE_PAPER_KEY, _merge_scrapes
    )
    listings = _read_delivered_listings(spark, data)
    out["quarantine"].write(listings.where(is_blank("title")))

    scrapes = with_paper_key(listings).select(
        F.trunc("loaded_on", "month").alias("month"),
        *PROFILE_PAPER_KEY,
        parse_non_negative_int("citation_count").alias("citations"),
        "scraped_at",
        F.col("loaded_on").alias("first_loaded_on"),
        F.col("loaded_on").alias("last_loaded_on"),
    )
    monthly_hashes = scrapes.groupBy("month").agg(_content_digest(scrapes)).collect()
    batch_ids = {
        month: f"{month}-{content_hash}"
        for month, content_hash in sorted(monthly_hashes)
    }
    pending = {
        month: batch_id
        for month, batch_id in batch_ids.items()
        if not table.has(batch_id)
    }
    if pending:
        batches = _partition_by_month(scrapes.where(F.col("month").isin(*pending)))
        for month, batch_id in pending.items():
            table.upsert(batches.where(F.col("month") == month).drop("month"), batch_id)
    return table.read()


@job
def collaboration_edges_incremental(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    new_from: str = "2021-10-01",
) -> DataFrame:
    """Store the co-author edges of the listings loaded before ``new_from``, then merge the later ones.

    Returns all edges, each with the ``outcome`` of that merge.
    """
    listings = _read_delivered_listings(spark, data)
    is_new = F.col("loaded_on") >= F.lit(new_from).cast("date")
    edge_store = CoauthorEdges(Outputs(spark, out_dir), load_name_cleaner(spark, data))
    content_hashes = dict(
        listings.groupBy(is_new).agg(_content_digest(listings)).collect()
    )
    for prefix, is_incremental in (
        (f"before-{new_from}", False),
        (f"from-{new_from}", True),
    ):
        batch_id = f"{prefix}-{content_hashes.get(is_incremental, 'empty')}"
        if not edge_store.has(batch_id):
            edge_store.merge(listings.where(is_new == is_incremental), batch_id)
    return edge_store.compared_with_first()


class CoauthorEdges:
    """An incrementally updated table of co-author edges, stored with the author teams they derive from.

    The teams record what each paper has already contributed to each pair, so reloading a paper is
    idempotent. A batch generates pairs only for the names in its own new or changed teams, regardless of how
    many others are stored under the same generic title. Teams are written before edges; if a run fails
    between the two writes, the next merge applies the missing edge updates.
    """

    def __init__(self, out: Outputs, normalizer: NameNormalizer):
        self._spark = out.spark
        self._cleaner = normalizer
        self._teams = out["teams"]
        self._edges = KeyedTable(
            out["edges"], EDGES_SCHEMA, PAIR_KEY, merge_by_sum("papers", "citations")
        )

    def has(self, batch_id: str) -> bool:
        """Return whether the given batch has already been merged."""
        return self._edges.has(batch_id)

    def merge(self, listings: DataFrame, batch_id: str) -> None:
        """Merge ``listings`` as one batch. ``batch_id`` must be unique to that batch."""
        if not self._teams.has(batch_id):
            self._teams.write(
                teams(
                    self._cleaner.mentions(
                        deduplicate_author_lists(listings), "author_list"
                    )
                ),
                batch_id,
            )
        for version in reversed(list(self._teams.finished())):
            if not self.has(version.label):
                new_teams = self._spark.read.schema(TEAMS_SCHEMA).parquet(version.path)
                existing_teams = self._teams.read_all(TEAMS_SCHEMA, before=version)
                with releasing(self._spark):
                    self._edges.upsert(
                        _compute_edge_deltas(existing_teams, new_teams), version.label
                    )

    def read(self) -> DataFrame:
        """Return the current ``papers`` and ``citations`` of every pair."""
        return self._edges.read()

    def compared_with_first(self) -> DataFrame:
        """Return the current edges with an ``outcome`` column describing the change since the first batch."""
        *_, first_version = self._teams.finished()
        versions = self._edges.folder.in_force()
        later_dfs = [
            self._edges.folder.read(version.label)
            for version in versions
            if version.label != first_version.label
        ]
        count_columns = ("papers", "citations")
        baseline = self._edges.folder.read(first_version.label).withColumns(
            {f"old_{name}": F.col(name) for name in count_columns}
        )
        # The first batch also contributes to the current values, unless it was compacted into a later version.
        dfs = [
            (
                baseline
                if len(later_dfs) < len(versions)
                else baseline.drop(*count_columns)
            ),
            *later_dfs,
        ]
        combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        totals = merge_by_sum(*count_columns, "old_papers", "old_citations")(
            combined.groupBy(*PAIR_KEY)
        )
        outcome = (
            F.when(F.col("old_papers").isNull(), "inserted")
            .when(
                F.expr("papers = old_papers AND citations = old_citations"), "unchanged"
            )
            .otherwise("updated")
        )
        return totals.select(*PAIR_KEY, "papers", "citations", outcome.alias("outcome"))


def _read_delivered_listings(spark: SparkSession, data: DataSource) -> DataFrame:
    """Read the listings, failing if any row has a null ``loaded_on``."""
    listings = read_table(spark, data, "profile_papers")
    audit.require_empty(
        listings.where("loaded_on IS NULL"), "Some listings have no loaded_on"
    )
    return listings


def _content_digest(df: DataFrame) -> Column:
    """Return an aggregate expression for a short, order-independent hash of the rows."""
    hash_sum = F.sum(F.xxhash64(digest(*df.columns)).cast("decimal(38, 0)"))
    return F.substring(F.md5(hash_sum.cast("string")), 1, 16)


def _compute_edge_deltas(existing_teams: DataFrame, new_teams: DataFrame) -> DataFrame:
    """Compute the papers and citations that ``new_teams`` add to each pair on top of ``existing_teams``."""
    combined = (
        new_teams.withColumn("counted", F.lit(None).cast("bigint"))
        if existing_teams.isEmpty()
        else _select_teams_to_compare(existing_teams, new_teams)
    )
    return (
        pairs_by_first(combined, "names", *PAIR_KEY)
        .groupBy("slice", *PAIR_KEY, "paper")
        .agg(F.max("counted").alias("counted"), F.max("citations").alias("citations"))
        .where("counted IS NULL OR citations > counted")
        .groupBy("slice", *PAIR_KEY)
        .agg(
            F.expr("count_if(counted IS NULL) AS papers"),
            F.expr("sum(citations - nvl(counted, 0)) AS citations"),
        )
        .drop("slice")
    )


def _select_teams_to_compare(
    existing_teams: DataFrame, new_teams: DataFrame
) -> DataFrame:
    """Union the new or changed teams with the overlapping existing ones, whose citations are in ``counted``."""
    overlapping = stash(_restrict_to_overlap(existing_teams, new_teams))
    # Skip teams whose names were already counted together with at least as many citations; they add nothing.
    counted = overlapping.groupBy("paper", "names").agg(
        F.max("citations").alias("counted")
    )
    changed = stash(
        lookup(new_teams, counted, ["paper", "names"])
        .where("nvl(citations > counted, true)")
        .drop("counted")
    )
    return (
        stash(_restrict_to_overlap(overlapping, changed))
        .withColumn("counted", F.col("citations"))
        .unionByName(changed, True)
    )


def _restrict_to_overlap(existing_teams: DataFrame, new_teams: DataFrame) -> DataFrame:
    """Restrict existing teams to the names in a new team of the same paper, keeping those with two or more."""
    name = F.explode("names").alias("name")
    affected_teams = lookup(
        existing_teams, new_teams.select("paper").distinct(), "paper", "left_semi"
    )
    members = affected_teams.withColumn("list_key", digest("names")).select(
        "paper", "list_key", "citations", name
    )
    shared_members = lookup(
        members,
        new_teams.select("paper", name).distinct(),
        ["paper", "name"],
        "left_semi",
    )
    return teams(shared_members).where(F.size("names") > 1)


def _merge_scrapes(visits: GroupedData) -> DataFrame:
    return visits.agg(
        F.max(F.struct("scraped_at", "citations"))["citations"].alias("citations"),
        F.max("scraped_at").alias("scraped_at"),
        F.min("first_loaded_on").alias("first_loaded_on"),
        F.max("last_loaded_on").alias("last_loaded_on"),
    )


def _partition_by_month(visits: DataFrame) -> DataFrame:
    """Aggregate to one row per month and key in a single pass, partitioned so each month can be read separately."""
    return stash(
        _merge_scrapes(visits.groupBy("month", *PROFILE_PAPER_KEY)).hint(
            "rebalance", "month"
        ),
        "month",
    )
