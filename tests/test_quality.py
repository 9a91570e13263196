"""Data-quality and constraint reports against DuckDB statements of their rows."""

import pytest

from starmart.plans import quality
from tests.conftest import assert_same_rows

CASES = [
    (quality.staging_events_profile, quality.STAGING_EVENTS_PROFILE_SQL),
    (quality.redelivered_records, quality.REDELIVERED_RECORDS_SQL),
    (quality.late_arriving_records, quality.LATE_ARRIVING_RECORDS_SQL),
    (quality.users_with_conflicting_profiles, quality.USERS_WITH_CONFLICTING_PROFILES_SQL),
    (quality.session_integrity_check, quality.SESSION_INTEGRITY_CHECK_SQL),
    (quality.not_null_report, quality.NOT_NULL_REPORT_SQL),
    (quality.varchar_limit_report, quality.VARCHAR_LIMIT_REPORT_SQL),
    (quality.primary_key_audit, quality.PRIMARY_KEY_AUDIT_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_quality_report_matches_duckdb_sql(spark, sf01, query, sql):
    assert_same_rows(query(spark, sf01), sf01, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_quality_report_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)


def test_star_integrity_report_matches_duckdb_sql(spark, sf01):
    assert_same_rows(quality.star_integrity_report(spark, sf01), sf01,
                     quality.STAR_INTEGRITY_REPORT_SQL)
