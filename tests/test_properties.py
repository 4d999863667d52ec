"""Laws of the operators, checked on the sf0.01 tables (and variations Spark derives from them)."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from jobtrail.functions.vocab import STAGES
from jobtrail.operators import logs as lg
from jobtrail.operators import status as st
from jobtrail.plans.workflow import WorkflowRun
from jobtrail.sources.tables import read_table
from tests.helpers import data_dir


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_current_status_ignores_order_and_repeats(spark):
    status = read_table(spark, data_dir("sf0.01"), "status_events")
    shuffled = status.unionByName(status.sample(fraction=0.3, seed=7)).repartition(7, F.rand(11))
    same(st.latest_status(status), st.latest_status(shuffled))


def test_dedup_is_idempotent(spark):
    d = data_dir("sf0.01")
    once = st.dedup_status(read_table(spark, d, "status_events"))
    same(st.dedup_status(once), once)
    logs_once = lg.dedup_logs(read_table(spark, d, "log_events"))
    same(lg.dedup_logs(logs_once), logs_once)


def test_workflow_moves_never_go_backwards(spark):
    moves = WorkflowRun(spark, data_dir("sf0.01"), None).transitions(shared=False)
    order = F.array_position(F.array(*[F.lit(s) for s in STAGES]), F.col("current_step"))
    started = moves.where(F.col("current_step_status") == "started").select("job_id", "position", order.alias("o"))
    w = F.lag("o").over(Window.partitionBy("job_id").orderBy("position"))
    assert started.withColumn("prev", w).where(F.col("prev") >= F.col("o")).count() == 0
    gaps = moves.groupBy("job_id").agg(F.max("position").alias("m"), F.count("*").alias("n"))
    assert gaps.where(F.col("m") != F.col("n")).count() == 0
