"""Simple jobs against DuckDB statements, and plan shape checks."""

import contextlib
import io

import pytest

from compare import assert_same
from refpay.operators.sql import reference_sql
from refpay.plans import jobs

CASES = {
    "funnel_orders": jobs.funnel_orders,
    "eligible_products": jobs.eligible_products,
    "latest_subscription_item": jobs.latest_subscription_item,
    "invoice_collection_summary": jobs.invoice_collection_summary,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf_dir, name):
    assert_same(CASES[name](spark, sf_dir), reference_sql(name), sf_dir)


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_core_plan_has_no_cartesian_product_or_python(spark, sf_dir):
    from refpay.operators.attribution import attribute_trials
    from refpay.operators.qualification import qualify_trials
    from refpay.operators.subscriptions import enrich_subscriptions
    from refpay.sources.tables import load_sources

    src = load_sources(spark, sf_dir)
    plan = plan_text(qualify_trials(attribute_trials(src.orders), enrich_subscriptions(src.history, src.items, src.customers, src.products), src.invoices))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(funnel_id), EqualTo(funnel_id,4417)]" in plan
