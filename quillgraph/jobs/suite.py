"""A resumable pipeline that runs the four standard network metrics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgraph.jobs.centrality import degree_centrality, pagerank_as_stored
from quillgraph.jobs.common import FULL, INTERNAL
from quillgraph.jobs.communities import keyword_label_propagation
from quillgraph.jobs.structure import clustering_report
from quillgraph.plans.concurrency import create_isolated_session, run_concurrently
from quillgraph.registry import job
from quillgraph.sources.catalog import GRAPH_TABLE_KEYS, DataSource, Inputs, read_table
from quillgraph.sources.store import Outputs


@dataclass(frozen=True)
class Step:
    """A job in the suite and the SQL aggregate expression that summarizes its result per scope."""

    job: Callable[..., DataFrame]
    headline: str
    scopes: tuple[str, ...] = (FULL, INTERNAL)
    writes_reports: bool = False


STEPS = (
    Step(degree_centrality, "max(total_degree)", writes_reports=True),
    Step(keyword_label_propagation, "count(DISTINCT community)", scopes=(FULL,)),
    Step(clustering_report, "avg(lcc_directed)", writes_reports=True),
    Step(pagerank_as_stored, "max(pagerank)"),
)


@job
def graph_suite_run(
    spark: SparkSession, data: DataSource, out_dir: str | None = None
) -> DataFrame:
    """Stage both networks as CSV, run degree, label propagation, clustering and PageRank, and summarize the results.

    Inputs are staged in ``input/<table>`` and each job's result is written to ``<job>/result``. ``out_dir``
    identifies the run: restarting with the same directory skips completed steps and reruns the rest.
    """
    out = Outputs(spark, out_dir)
    paths = run_concurrently(
        spark, *[partial(_staged_path, data, table, out) for table in GRAPH_TABLE_KEYS]
    )
    staged = Inputs(csv=dict(zip(GRAPH_TABLE_KEYS, paths)))
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *[partial(_summary, step, staged, out) for step in STEPS]
        ),
    )


def _staged_path(data: DataSource, table: str, out: Outputs) -> str:
    staging_table = out[f"input/{table}"]
    latest_version = staging_table.latest()
    return (
        latest_version.path
        if latest_version
        else staging_table.write_csv(read_table(out.spark, data, table))
    )


def _summary(step: Step, staged: Inputs, out: Outputs) -> DataFrame:
    """Run a step unless its result already exists, then summarize the stored result."""
    job_name = step.job.__name__
    result_table = out[f"{job_name}/result"]
    if not result_table.has():
        job_kwargs = {"out_dir": out[job_name].path} if step.writes_reports else {}
        result = step.job(create_isolated_session(out.spark), staged, **job_kwargs)
        result_table.write(
            result
            if "scope" in result.columns
            else result.withColumn("scope", F.lit(FULL))
        )
    summary = (
        result_table.read()
        .groupBy("scope")
        .agg(F.count("*").alias("rows"), F.expr(step.headline).alias("headline"))
    )
    scopes = (
        out.spark.tvf.explode(F.lit(list(step.scopes)))
        .toDF("scope")
        .withColumn("job", F.lit(job_name))
    )
    return scopes.join(summary, "scope", "left").selectExpr(
        "job",
        "scope",
        "coalesce(rows, 0) AS result_rows",
        "double(headline) AS headline",
    )
