"""Settings jobs on a settings table and changes the test builds."""

import datetime as dt

from tillroll.plans import settings

T = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_listing_value_and_updates(spark):
    table = spark.createDataFrame([(1, "company_name", "Shop", "Name on invoices", T, 1),
                                   (2, "session_ttl_hours", "8", None, T, 99)], settings.SETTINGS_SCHEMA)
    accounts = spark.createDataFrame([(1, "boss")], "account_id bigint, login_name string")
    listing = {r.config_key: r.updated_by for r in settings.config_listing(table, accounts).collect()}
    assert listing == {"company_name": "boss", "session_ttl_hours": "(deleted)"}
    assert [r.config_value for r in settings.config_value(table, "session_ttl_hours").collect()] == ["8"]
    assert settings.config_value(table, "nope").count() == 0
    changes = spark.createDataFrame([
        (10, "session_ttl_hours", "12", 1, T + dt.timedelta(hours=1)),
        (11, "session_ttl_hours", "10", 1, T + dt.timedelta(hours=2)),
        (12, "new_key", "x", 1, T),          # unknown keys are rejected, never inserted
        (13, "company_name", "", 1, T),      # empty values are rejected
    ], settings.CHANGE_SCHEMA)
    out = settings.update_config(table, changes)
    assert {r.request_id: r.reason for r in out.result.collect()} == {10: None, 11: None, 12: "unknown_key",
                                                                       13: "empty_value"}
    new = {r.config_key: (r.config_value, r.updated_by) for r in out.tables["system_config"].collect()}
    assert new == {"company_name": ("Shop", 1), "session_ttl_hours": ("10", 1)}
