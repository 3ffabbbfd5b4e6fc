"""Jobs that derive the keyword co-occurrence network and researcher expertise from repository records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgraph.functions.keywords import (
    KEYWORD_SEPARATOR,
    keyword_list,
    parse_keywords,
)
from quillgraph.functions.text import (
    NO_KEYWORDS,
    cross_source_key,
    digest,
    parse_non_negative_int,
)
from quillgraph.graph.labels import propagate_labels_in_cliques
from quillgraph.graph.model import ENDPOINT_COLUMNS, Graph
from quillgraph.jobs.common import last_job_title, read_staff_names
from quillgraph.operators.joins import lookup
from quillgraph.operators.pairs import pairs_within
from quillgraph.operators.ranking import number_rows, top_n_per_group
from quillgraph.operators.set_similarity import count_shared, jaccard_pairs
from quillgraph.plans.evaluation import evaluate_once
from quillgraph.plans.workspace import stash
from quillgraph.registry import job
from quillgraph.sources.catalog import DataSource, read_table
from quillgraph.sources.store import Outputs


def get_papers_with_keywords(records: DataFrame) -> DataFrame:
    """Return the distinct ``title`` and ``keywords`` of the records that have keywords."""
    return (
        records.where(F.col("keywords") != NO_KEYWORDS)
        .select("title", "keywords")
        .dropDuplicates()
    )


def keyword_pairs(papers: DataFrame, separator: str = KEYWORD_SEPARATOR) -> DataFrame:
    """Count the ``shared_papers`` of each keyword pair, where ``keyword_a`` < ``keyword_b``.

    Papers are pre-aggregated by keyword set, so a very common set is expanded into pairs only once.
    """
    keyword_sets = papers.groupBy(
        parse_keywords("keywords", separator).alias("keywords")
    ).count()
    pairs = pairs_within(keyword_sets, "keywords", "keyword_a", "keyword_b")
    return pairs.groupBy("keyword_a", "keyword_b").agg(
        F.sum("count").alias("shared_papers")
    )


def build_keyword_network(
    records: DataFrame, separator: str = KEYWORD_SEPARATOR
) -> Graph:
    """Build the co-occurrence network. Vertices have a ``keyword``, a ``papers`` count and an id in keyword order."""
    papers = get_papers_with_keywords(records)
    keywords = papers.select(
        F.explode(parse_keywords("keywords", separator)).alias("keyword")
    )
    vertices = number_rows(
        keywords.groupBy("keyword").agg(F.count("*").alias("papers")), ["keyword"], "id"
    )
    edges = keyword_pairs(papers, separator)
    for keyword_column, endpoint in zip(("keyword_a", "keyword_b"), ENDPOINT_COLUMNS):
        edges = lookup(
            edges,
            vertices.select("keyword", "id").toDF(keyword_column, endpoint),
            keyword_column,
        )
    return Graph(vertices, edges)


@job
def keyword_lists_prepare(
    spark: SparkSession, data: DataSource, separator: str = KEYWORD_SEPARATOR
) -> DataFrame:
    """Deduplicate repository records by title and keywords, and split the keywords into an array."""
    papers = get_papers_with_keywords(read_table(spark, data, "repository_records"))
    return papers.withColumn("keyword_list", keyword_list("keywords", separator))


@job
def keyword_graph_build(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    separator: str = KEYWORD_SEPARATOR,
) -> DataFrame:
    """Build the network of keywords that occur on the same papers.

    Writes ``vertices`` and ``edges`` as CSV files in the format that the keyword jobs read.
    """
    network = build_keyword_network(
        read_table(spark, data, "repository_records"), separator
    )
    edges = stash(
        network.edges.selectExpr(
            "keyword_a",
            "keyword_b",
            "src AS keyword_1",
            "dst AS keyword_2",
            "shared_papers",
        )
    )
    vertices = network.vertices.select(F.col("id").alias("keyword_id"), "keyword")
    Outputs(spark, out_dir).write(
        csv={"vertices": vertices, "edges": edges.drop("keyword_a", "keyword_b")}
    )
    return edges


@job
def repository_topic_communities(
    spark: SparkSession,
    data: DataSource,
    steps: int = 10,
    separator: str = KEYWORD_SEPARATOR,
) -> DataFrame:
    """Cluster the repository's keywords into topics by label propagation, naming each topic after a keyword."""
    records = read_table(spark, data, "repository_records")
    vertices = build_keyword_network(records, separator).vertices
    keyword_sets = records.select(
        parse_keywords("keywords", separator).alias("keywords")
    ).distinct()
    memberships = keyword_sets.withColumn(
        "clique", evaluate_once(digest("keywords"))
    ).withColumn("keyword", F.explode("keywords"))
    memberships = stash(lookup(memberships, vertices, "keyword").select("id", "clique"))
    labeled = propagate_labels_in_cliques(
        vertices, memberships, steps
    ).withColumnRenamed("community", "label")
    community_names = vertices.select("id", "keyword").toDF("label", "community")
    communities = (
        labeled.groupBy("label")
        .agg(F.count("*").alias("community_size"))
        .join(community_names, "label")
    )
    return lookup(labeled, communities, "label").select(
        "keyword", "papers", "community", "community_size"
    )


@job
def researcher_expertise(
    spark: SparkSession,
    data: DataSource,
    top: int = 5,
    separator: str = KEYWORD_SEPARATOR,
) -> DataFrame:
    """Return each staff member's most used keywords, breaking ties in favor of those that fewer researchers use."""
    keyword_counts = stash(
        _read_staff_records(spark, data)
        .select("research_name", "title", "keywords")
        .distinct()
        .select(
            "research_name",
            F.explode(parse_keywords("keywords", separator)).alias("keyword"),
        )
        .groupBy("research_name", "keyword")
        .agg(F.count("*").alias("papers"))
    )
    researcher_counts = keyword_counts.groupBy("keyword").agg(
        F.count("*").alias("researchers")
    )
    order_by = [F.desc("papers"), "researchers", "keyword"]
    top_keywords = top_n_per_group(
        lookup(keyword_counts, researcher_counts, "keyword"),
        ["research_name"],
        order_by,
        top,
    )
    return top_keywords.select(
        "research_name", "place", "keyword", "papers", "researchers"
    )


@job
def expert_directory_build(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    top: int = 3,
    separator: str = KEYWORD_SEPARATOR,
) -> DataFrame:
    """Build an expert directory listing, for each keyword, the staff whose deposits on it are cited most.

    A deposit's citation count is the maximum across all profiles listing its title. Ties are broken by the
    number of ``papers``, and ``researchers`` counts all staff using the keyword. Writes the table ``directory``.
    """

    def with_paper_hash(df: DataFrame) -> DataFrame:
        keyed = df.withColumn("paper", cross_source_key("title")).where("paper != ''")
        return keyed.withColumn("paper", digest("paper"))

    listings = with_paper_hash(read_table(spark, data, "profile_papers"))
    paper_citations = listings.groupBy("paper").agg(
        F.max(parse_non_negative_int("citation_count")).alias("citations")
    )
    keyword = F.explode(parse_keywords("keywords", separator)).alias("keyword")
    staff_paper_keywords = (
        with_paper_hash(_read_staff_records(spark, data))
        .select("research_name", "paper", keyword)
        .distinct()
    )
    experts = stash(
        lookup(staff_paper_keywords, paper_citations, "paper")
        .groupBy("keyword", "research_name")
        .agg(
            F.count("*").alias("papers"), F.expr("nvl(sum(citations), 0) AS citations")
        )
    )
    top_experts = top_n_per_group(
        experts,
        ["keyword"],
        [F.desc("citations"), F.desc("papers"), "research_name"],
        top,
    )
    job_titles = (
        read_table(spark, data, "staff")
        .groupBy(F.trim("researcher").alias("research_name"))
        .agg(last_job_title())
    )
    with_counts = top_experts.join(
        experts.groupBy("keyword").agg(F.count("*").alias("researchers")), "keyword"
    )
    directory = lookup(with_counts, job_titles, "research_name").select(
        "keyword",
        "place",
        "research_name",
        "job_title",
        "papers",
        "citations",
        "researchers",
    )
    return Outputs(spark, out_dir)["directory"].write(directory)


@job
def topic_peers(
    spark: SparkSession,
    data: DataSource,
    min_jaccard: float = 0.3,
    separator: str = KEYWORD_SEPARATOR,
) -> DataFrame:
    """Find pairs of staff with similar keyword sets by Jaccard similarity, and count their shared deposits."""
    records = _read_staff_records(spark, data).withColumnRenamed(
        "research_name", "owner"
    )
    keywords = records.select(
        "owner", F.explode(parse_keywords("keywords", separator)).alias("item")
    ).distinct()
    deposits = (
        records.select("owner", F.col("id_code").alias("item")).dropna().distinct()
    )
    pair_key = ["name_a", "name_b"]
    peers = stash(
        jaccard_pairs(keywords, min_jaccard).toDF(
            *pair_key, "shared_keywords", "jaccard"
        )
    )
    shared_deposits = count_shared(
        peers.select(pair_key), *pair_key, deposits, "shared_deposits"
    )
    return peers.join(shared_deposits, pair_key, "left").fillna(0, "shared_deposits")


def _read_staff_records(spark: SparkSession, data: DataSource) -> DataFrame:
    records = read_table(spark, data, "repository_records")
    return lookup(
        records,
        read_staff_names(spark, data, "research_name"),
        "research_name",
        "left_semi",
    )
