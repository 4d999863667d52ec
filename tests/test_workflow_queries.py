import pytest

from jobtrail.plans import reference_sql
from jobtrail.plans import workflow as plans
from tests.helpers import assert_same


def test_verdict_counts_matches_sql(spark, sf001):
    assert_same(plans.verdict_counts(spark, sf001), reference_sql()["verdict_counts"], sf001)


@pytest.mark.parametrize("query", [plans.workflow_history, plans.lookup_workflows])
def test_requested_jobs_get_their_rows_of_the_whole_result(spark, sf001, query):
    jobs = ["jid-000000001", *(r.job_id for r in plans.workflow_verdicts(spark, sf001).limit(3).collect())]
    whole = query(spark, sf001)
    want = sorted(str(tuple(r)) for r in whole.where(whole.job_id.isin(jobs)).collect())
    assert want and sorted(str(tuple(r)) for r in query(spark, sf001, jobs=jobs).collect()) == want


def test_requested_jobs_reach_the_scans(spark, sf001):
    run = plans.WorkflowRun(spark, sf001, jobs=["jid-000000001", "jid-000000002"])
    for rows in (run.submissions, run.status, run.step_results, run.logs):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "In(job_id" in plan.split("PushedFilters")[1]
