"""Check that every job expressible in SQL matches its reference statement on tables with corrupted rows added."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from pharmalake.plans.catalog import discover_jobs
from pharmalake.quality.statements import render_statement, list_statement_names
from tests.comparison import describe_differences

JOBS = discover_jobs()

# Job name to SQL statement name, where the two differ. Statements are named after their output.
RESULT_NAMES = {
    "atc_index_walk": "atc_index",
    "billing_sheets_load": "package_payment_limits",
    "class_membership_load": "class_memberships",
    "concept_ids": "active_product_ids",
    "covered_entities_load": "entity_networks",
    "daily_dose_load": "daily_doses",
    "disease_crosswalk_load": "disease_crosswalk",
    "hospital_cost_reports": "hospital_profiles",
    "household_files_load": "fills_with_conditions",
    "label_mappings_load": "label_mappings",
    "lookup_lists_load": "lookup_list_lines",
    "model_tests": "failed_model_tests",
    "ndc_history_load": "ndc_history",
    "orange_book_load": "protected_products",
    "pharmacy_network_load": "plan_networks",
    "purple_book_load": "purple_book",
    "qumi_load": "interchangeable_packages",
    "retail_price_load": "retail_prices",
    "rxterms_load": "prescribing_terms",
    "schema_tests": "failed_core_tests",
    "shortage_load": "shortages",
    "source_tests": "failed_source_tests",
    "stale_sources": "source_freshness",
    "substance_registry_load": "registered_substances",
    "value_set_load": "value_set_codes",
}


@pytest.fixture(scope="module")
def results(request, spark, rough_dir) -> Iterator[dict[str, Future]]:
    """Yield a future per selected job. Jobs run concurrently because each uses few cores on tables this small."""
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        job: pool.submit(lambda job=job: JOBS[job](spark, rough_dir).toArrow())
        for job in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "job", sorted(RESULT_NAMES.keys() | (JOBS.keys() & list_statement_names()))
)
def test_job_matches_reference_sql(results, rough_database, job):
    result = results[job].result()
    assert len(result) > 0
    assert not describe_differences(
        result, rough_database.sql(render_statement(RESULT_NAMES.get(job, job)))
    )
