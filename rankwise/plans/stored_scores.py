"""Search scores that stay current as results are delivered, without scoring everything again.

A search's score depends on results of its own industry only: on the baselines of the
industry's domains, the weights of its listings and how often results show them. So a
delivery of new results is scored together with the stored results of the industries that
it touches; results and scores of all other industries are neither read nor written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.plans import enrich as E
from rankwise.plans.scores import VISIBILITY_COLUMNS
from rankwise.plans.scoring_plan import ScoringPlan
from rankwise.sources.schemas import SERP_RESULTS
from rankwise.sources.tables import TableSet

RESULT_COLUMNS = [f.name for f in SERP_RESULTS.fields]
RESULTS_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SERP_RESULTS.fields) + ", delivery bigint, of_industry string"
SCORES_SCHEMA = (
    "search_term_type string, tenant_id bigint, term string, location_id string, industry string, search_date date, "
    "tot_score double, tot_abs_score double, serp_score int, serp_score_gp int, old_rep_score double, "
    "new_rep_score double, score_change int, flag_no_reviews int, of_industry string"
)


class StoredScores:
    """Results, baseline sums and scores under ``folder``; the other scoring tables stay as they are.

    - ``results/delivery=N/of_industry=X``: the results of each delivery, by industry.
    - ``baseline_sums/delivery=N``: what each delivery adds to the baselines of its domains.
    - ``scores/of_industry=X``: the current scores of each industry.

    A delivery that is added again, say after a stop, replaces its own results and sums, so
    nothing counts twice. Results without an industry form a group of their own.
    """

    def __init__(self, tables: TableSet, folder: str, as_of: dt.date, files_per_industry: int = 8):
        self.tables = tables
        self.folder = folder
        self.as_of = as_of
        self.files_per_industry = files_per_industry

    def add(self, results: DataFrame, delivery: int) -> None:
        """Store new results, none of which came in another delivery, and score the industries they touch."""
        spark = self.tables.spark
        profile = E.location_profile(self.tables["business_locations"], self.tables["tenants"])
        located = E.locate_results(results, profile, self.tables["tenants"])
        # A large industry is spread over several tasks, each of which writes one file.
        by_industry = located.select(*RESULT_COLUMNS, F.col("industry").alias("of_industry")).repartition(
            "of_industry", F.pmod(F.hash("id"), F.lit(self.files_per_industry))
        )
        by_industry.write.mode("overwrite").partitionBy("of_industry").parquet(f"{self.folder}/results/delivery={delivery}")

        received = spark.read.schema(RESULTS_SCHEMA).parquet(f"{self.folder}/results").where(F.col("delivery") <= delivery)
        new = received.where(F.col("delivery") == delivery)
        # One name per line of business: a short list, which lets Spark skip all other folders.
        touched = [r[0] or "" for r in new.select("of_industry").distinct().collect()]

        def is_touched(industry: str) -> Column:
            return F.coalesce(F.col(industry), F.lit("")).isin(touched)

        E.baseline_sums(E.locate_rated_results(new, profile, self.tables["tenants"])).write.mode("overwrite").parquet(
            f"{self.folder}/baseline_sums/delivery={delivery}"
        )
        if not touched:
            return
        sums = spark.read.parquet(f"{self.folder}/baseline_sums").where((F.col("delivery") <= delivery) & is_touched("industry"))
        plan = self._plan(received.where(is_touched("of_industry")), stages=f"{self.folder}/stages", baseline_sums=sums)
        scores = plan.visibility.withColumn("of_industry", F.col("industry"))
        scores.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("of_industry").parquet(
            f"{self.folder}/scores"
        )

    def scores(self) -> DataFrame:
        """The current score of every search; no rows before the first results."""
        spark = self.tables.spark
        try:
            return spark.read.schema(SCORES_SCHEMA).parquet(f"{self.folder}/scores").select(*VISIBILITY_COLUMNS)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], SCORES_SCHEMA).select(*VISIBILITY_COLUMNS)

    def _plan(self, results: DataFrame, **options) -> ScoringPlan:
        tables = TableSet(self.tables.spark, self.tables.base_dir, self.tables.validate)
        tables.override("serp_results", results.select(*RESULT_COLUMNS))
        return ScoringPlan(tables, self.as_of, **options)
