"""Text classification for imputing the subject field of repository records."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgraph.jobs.repository import LEVEL_SEPARATOR
from quillgraph.learning.terms import learn_vocabulary, term_of, words
from quillgraph.operators.joins import lookup
from quillgraph.operators.ranking import number_rows
from quillgraph.plans.workspace import stash
from quillgraph.registry import job
from quillgraph.sources.catalog import DataSource, read_table
from quillgraph.sources.store import Outputs

PAPER_KEY = ("title", "keywords")


@job
def subject_field_classifier(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    held_out_year: str = "2021",
) -> DataFrame:
    """Train a classifier on titles and keywords, and predict the subject field of unlabeled and held-out records.

    Labeled records from ``held_out_year`` are excluded from training. The ``accuracy`` report
    compares the model's accuracy on them with a majority-class baseline.
    """
    has_field = F.col("subjects").contains(LEVEL_SEPARATOR)
    records = (
        read_table(spark, data, "repository_records")
        .dropna(subset="title")
        .withColumn(
            "field",
            F.when(has_field, F.substring_index("subjects", LEVEL_SEPARATOR, 1)),
        )
    )
    is_training = F.col("field").isNotNull() & ~F.col("pub_year").eqNullSafe(
        held_out_year
    )
    training = records.where(is_training)
    to_predict = records.where(~is_training)
    label_index = number_rows(
        training.groupBy("field").count(), [F.desc("count"), "field"], "label"
    ).drop("count")
    predictions = stash(
        _predict(training, label_index, to_predict.select(*PAPER_KEY).distinct())
    )

    majority_class = label_index.where("label = 0").agg(F.max("field")).scalar()
    evaluation = lookup(
        to_predict.dropna(subset="field"), predictions, PAPER_KEY
    ).select(
        (F.col("field") == F.col("predicted_field")).cast("int").alias("model"),
        (F.col("field") == majority_class).cast("int").alias("baseline"),
    )
    Outputs(spark, out_dir)["accuracy"].write_csv(
        evaluation.selectExpr(
            "count(*) AS held_out_rows",
            "avg(model) AS model",
            "avg(baseline) AS baseline",
        )
    )
    return predictions


def _predict(
    training: DataFrame, label_index: DataFrame, papers: DataFrame
) -> DataFrame:
    """Fit multinomial naive Bayes and return ``papers`` with the predicted field and its confidence."""
    if label_index.isEmpty():
        return papers.selectExpr(
            *PAPER_KEY, "string(NULL) AS predicted_field", "double(NULL) AS confidence"
        )
    # Append an empty token so that a record with no words still has a term to count.
    terms = F.transform(F.array_append(words(), ""), term_of).alias("terms")
    examples = stash(lookup(training, label_index, "field").select("label", terms))
    vectorizer = learn_vocabulary(examples)
    model = NaiveBayes().fit(vectorizer.transform(examples))
    predictions = model.transform(
        vectorizer.transform(papers.select(*PAPER_KEY, terms))
    ).select(
        *PAPER_KEY,
        F.col("prediction").cast("bigint").alias("label"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )
    return lookup(predictions, label_index, "label").select(
        *PAPER_KEY, F.col("field").alias("predicted_field"), "confidence"
    )
