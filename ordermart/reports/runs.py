"""Reports on the audit log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.aggregates import sum_or_zero
from ordermart.functions.times import seconds_between
from ordermart.operators.ordered import with_running_totals
from ordermart.plans.audit import SUCCESS
from ordermart.schemas import DATE, DOUBLE

RUN_HISTORY_LIMIT = 10


def run_history(run_log: DataFrame, limit: int = RUN_HISTORY_LIMIT) -> DataFrame:
    """Return the latest runs across all jobs, newest first."""
    return run_log.orderBy(F.desc("start_time"), "run_id").limit(limit)


def find_missed_days(run_log: DataFrame) -> DataFrame:
    """Find days without a successful run, from each job's first run to the log's last date.

    The scheduler does not backfill them automatically. `attempts` is 0 if the job never started.
    """
    runs = run_log.withColumn("run_date", F.col("start_time").cast(DATE))
    daily_runs = runs.groupBy("dag_name", "run_date").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("status") == SUCCESS).alias("successes"),
    )
    first_run_dates = daily_runs.groupBy("dag_name").agg(
        F.min("run_date").alias("first_day")
    )
    age_days = F.datediff(daily_runs.agg(F.max("run_date")).scalar(), "first_day")
    expected_runs = (
        first_run_dates.withColumn("age", age_days)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "age")))
        .select("dag_name", F.date_add("first_day", "offset").alias("run_date"))
    )
    outcomes = expected_runs.join(daily_runs, ["dag_name", "run_date"], "left").fillna(
        0
    )
    return outcomes.filter(F.col("successes") == 0).drop("successes")


def overlapping_runs(run_log: DataFrame) -> DataFrame:
    """Find runs that started during another run of the same job, which can load a day twice.

    Uses a sweep line over start and end events to avoid pairwise comparisons. A run whose end
    time is null or not after its start can be reported, but never counts as in progress.
    """
    has_duration = F.col("end_time") > F.col("start_time")
    event_cols = ["dag_name", "run_id", "time", "change"]
    starts = run_log.select(
        "dag_name", "run_id", "start_time", F.when(has_duration, 1).otherwise(0)
    )
    ends = run_log.filter(has_duration).select(
        "dag_name", "run_id", "end_time", F.lit(-1)
    )
    is_start = F.col("change") >= 0
    events = starts.union(ends).toDF(*event_cols).withColumn("is_start", is_start)
    concurrency = with_running_totals(
        events, ["dag_name"], ["time", "is_start", "run_id"], going=F.col("change")
    )
    overlap_count = F.col("going") - F.col("change")
    return concurrency.filter(is_start & (overlap_count > 0)).select(
        "run_id",
        "dag_name",
        F.col("time").alias("start_time"),
        overlap_count.alias("runs_in_progress"),
    )


def run_reliability(run_log: DataFrame) -> DataFrame:
    """Summarize failures, longest failure streak and successful-run volume and timing per job."""
    succeeded = F.col("status").eqNullSafe(SUCCESS)
    duration_seconds = seconds_between(F.col("start_time"), F.col("end_time")).cast(
        DOUBLE
    )
    job_stats = run_log.groupBy("dag_name").agg(
        F.count("*").alias("runs"),
        F.count_if(~succeeded).alias("failed_runs"),
        sum_or_zero(F.when(succeeded, F.col("rows_processed"))).alias("rows_processed"),
        F.max(F.when(succeeded, F.col("start_time"))).alias("last_success"),
        F.avg(F.when(succeeded & (duration_seconds >= 0), duration_seconds)).alias(
            "avg_seconds"
        ),
    )
    # Gaps and islands: consecutive failures share the same running count of successes.
    outcomes = run_log.select("dag_name", "start_time", "run_id", "status")
    streaks = (
        with_running_totals(
            outcomes,
            ["dag_name"],
            ["start_time", "run_id"],
            successes=succeeded.cast("int"),
        )
        .groupBy("dag_name", "successes")
        .agg(F.count_if(~succeeded).alias("length"))
        .groupBy("dag_name")
        .agg(F.max("length").alias("longest_failure_streak"))
    )
    return job_stats.join(streaks, "dag_name").select(
        "dag_name",
        "runs",
        "failed_runs",
        "longest_failure_streak",
        "rows_processed",
        "last_success",
        "avg_seconds",
    )
