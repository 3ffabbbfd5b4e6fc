"""Jobs that clean the scraped articles and aggregate their citations."""

from __future__ import annotations

from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillgraph.functions.names import split_names
from quillgraph.functions.text import UNKNOWN, parse_non_negative_int
from quillgraph.jobs.common import read_staff_names
from quillgraph.operators import audit
from quillgraph.operators.aliases import get_latest_alias_mapping
from quillgraph.operators.joins import lookup
from quillgraph.operators.ranking import rank_descending
from quillgraph.operators.rules import apply_rules, summarize_rule_impact, parse_rules
from quillgraph.plans.workspace import stash
from quillgraph.registry import job
from quillgraph.sources.catalog import DataSource, read_table
from quillgraph.sources.store import Outputs

# Years known to be scraping errors, and a pattern that detects text decoded with the wrong charset.
IMPLAUSIBLE_YEARS = ("85", "1963", "1976", "1978", "2022")
MOJIBAKE_PATTERN = "Ã|â€"

DEFAULT_RULES_FILE = "article_rules.json"

STATUS_KEPT = "kept"


def validate_articles(
    articles: DataFrame, staff: DataFrame, rejected_years: Sequence[str]
) -> DataFrame:
    """Add ``researcher``, numeric ``citations`` and a validation ``status`` to each article.

    Some ``profile_author`` values contain a full author list or extra text around the name, so the first
    entry that matches a ``researcher`` in ``staff`` is used. The status identifies the first failed check.
    """
    owner_candidates = (
        articles.select("profile_author")
        .distinct()
        .select(
            "*", F.posexplode(split_names("profile_author")).alias("place", "entry")
        )
        .withColumn("researcher", F.trim("entry"))
    )
    owners = (
        lookup(owner_candidates, staff, "researcher", "left_semi")
        .groupBy("profile_author")
        .agg(F.min_by("researcher", "place").alias("researcher"))
    )
    year = F.col("pub_date")
    publisher = F.col("publisher")
    status = (
        F.when(F.col("researcher").isNull(), "bad_author")
        .when(year.isNull() | year.isin(list(rejected_years)), "bad_year")
        .when(
            F.col("citations").isNull() & ~F.col("citation").eqNullSafe(UNKNOWN),
            "bad_citation",
        )
        .when(publisher.isNull() | publisher.rlike(MOJIBAKE_PATTERN), "bad_publisher")
        .otherwise(STATUS_KEPT)
    )
    parsed = lookup(articles, owners, "profile_author").withColumn(
        "citations", parse_non_negative_int("citation")
    )
    return parsed.withColumn("status", status)


@job
def scraped_articles_clean(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    rejected_years: Sequence[str] = IMPLAUSIBLE_YEARS,
) -> DataFrame:
    """Audit the scraped articles, resolve their profile owners and quarantine invalid rows.

    The input may be CSV. Writes the ``clean`` and ``quarantine`` tables, and the
    ``missing_values`` and ``repeated_titles`` reports.
    """
    articles = read_table(spark, data, "scraped_articles")
    validated = stash(
        validate_articles(articles, read_staff_names(spark, data), rejected_years)
    )
    is_valid = F.col("status") == STATUS_KEPT
    Outputs(spark, out_dir).write(
        tables={
            "clean": validated.where(is_valid).drop("status"),
            "quarantine": validated.where(~is_valid),
        },
        csv={
            "missing_values": audit.missing_values(articles),
            "repeated_titles": audit.summarize_duplicates(
                articles, "title", "profile_author"
            ),
        },
    )
    return validated


@job
def article_schema_report(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    rejected_years: Sequence[str] = IMPLAUSIBLE_YEARS,
) -> DataFrame:
    """Profile each column's type, nulls and values before and after the articles are cleaned.

    Writes the ``clean`` table, and saves the returned report alongside it as ``schema_report``.
    """
    articles = read_table(spark, data, "scraped_articles")
    outputs = Outputs(spark, out_dir)
    validated = validate_articles(
        articles, read_staff_names(spark, data), rejected_years
    )
    stages = {
        "raw": articles,
        "clean": outputs["clean"].write(
            validated.where(F.col("status") == STATUS_KEPT).drop("status")
        ),
    }
    before, after = (
        audit.profile_columns(stages[name]).select(F.lit(name).alias("stage"), "*")
        for name in stages
    )
    report = stash(before.union(after))
    outputs["schema_report"].write_csv(report)
    return report


@job
def author_citation_report(
    spark: SparkSession,
    data: DataSource,
    rejected_years: Sequence[str] = IMPLAUSIBLE_YEARS,
) -> DataFrame:
    """Rank researchers by the total and mean citations of their valid articles."""
    validated = validate_articles(
        read_table(spark, data, "scraped_articles"),
        read_staff_names(spark, data),
        rejected_years,
    )
    totals = (
        validated.where(F.col("status") == STATUS_KEPT)
        .groupBy("researcher")
        .agg(
            F.count("*").alias("papers"),
            F.count("citations").alias("cited_papers"),
            F.sum("citations").alias("total_citations"),
        )
        .withColumn("mean_citations", F.try_divide("total_citations", "cited_papers"))
    )
    return rank_descending(
        stash(totals), {"total_citations": "total_rank", "mean_citations": "mean_rank"}
    )


@job
def article_rules_apply(
    spark: SparkSession, data: DataSource, out_dir: str | None = None, rules: str = ""
) -> DataFrame:
    """Apply an ordered list of repair and reject rules to the scraped articles and report each rule's impact.

    ``rules`` is the path to a JSON file. It defaults to quillgraph/jobs/article_rules.json, which also
    serves as an example of the format. A repair rule may use ``author_aliases`` as its lookup table.

    Returns the ``repaired`` and ``rejected`` row counts per ``rule_no``, and the rows, owners and citations
    remaining after that rule. Writes the ``clean`` and ``quarantine`` tables and the ``repairs`` report.
    """
    if rules:
        parsed_rules = parse_rules(
            "".join(
                row.value for row in spark.read.text(str(rules), lineSep="\0").collect()
            )
        )
    else:
        parsed_rules = parse_rules(
            files(__package__).joinpath(DEFAULT_RULES_FILE).read_text(encoding="utf-8")
        )
    articles = read_table(spark, data, "scraped_articles")
    aliases = get_latest_alias_mapping(read_table(spark, data, "author_aliases"))
    validated = apply_rules(articles, parsed_rules, {"author_aliases": aliases})
    Outputs(spark, out_dir).write(
        tables={
            "clean": validated.where("rejected_by IS NULL").select(articles.columns),
            "quarantine": validated.dropna(subset="rejected_by").drop("repairs"),
        },
        csv={"repairs": validated.select("title", F.inline("repairs"))},
    )
    return _summarize_rule_results(validated, len(parsed_rules))


def _summarize_rule_results(validated: DataFrame, rules: int) -> DataFrame:
    """Return repaired, rejected and remaining counts per rule. Cost scales with rows plus repairs, not rows x rules."""
    cumulative_rows = F.sum("rows").over(
        Window.partitionBy("value").orderBy(F.desc("rule_no"))
    )
    owners_removed = (cumulative_rows > 0).cast("int") - (
        cumulative_rows > F.col("rows")
    ).cast("int")
    citations_removed = F.col("rows") * parse_non_negative_int("value")
    metrics = validated.sparkSession.range(1, rules + 1, numPartitions=1).selectExpr(
        "int(id) AS rule_no"
    )
    for impact in (
        validated.select(
            F.explode("repairs.rule_no").alias("rule_no"), F.lit(1).alias("repaired")
        ),
        summarize_rule_impact(validated, "citation", rules).select(
            "rule_no", "rows", citations_removed.alias("citations")
        ),
        summarize_rule_impact(validated, "profile_author", rules)
        .dropna()
        .select("rule_no", owners_removed.alias("owners")),
    ):
        metrics = metrics.unionByName(impact, allowMissingColumns=True)
    totals = metrics.groupBy("rule_no").agg(
        *[F.sum(name).alias(name) for name in metrics.columns[1:]]
    )
    # An unpartitioned window is safe here because there is only one row per rule.
    later_rules_window = Window.orderBy(F.desc("rule_no")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining = [
        F.sum(name).over(later_rules_window).alias(f"{name}_left")
        for name in ("rows", "owners", "citations")
    ]
    summary = totals.select(
        "rule_no", "repaired", F.col("rows").alias("rejected"), *remaining
    )
    return summary.where(F.col("rule_no") <= rules).fillna(0)
