"""Database export settings (no database is started by these tests)."""

import pytest

from fundwise.plans.layout import export_to_database, jdbc_settings


def test_settings_come_from_the_environment():
    # Made-up connection settings for the test.
    env = {"POSTGRES_HOST": "db.example", "POSTGRES_DB": "funding", "POSTGRES_USER": "etl", "POSTGRES_PASSWORD": "x"}
    url, props = jdbc_settings(env)
    assert url == "jdbc:postgresql://db.example/funding"
    assert props["user"] == "etl" and props["password"] == "x" and props["driver"] == "org.postgresql.Driver"


def test_missing_settings_and_bad_mode_are_refused(spark, monkeypatch):
    for k in ("POSTGRES_HOST", "POSTGRES_DB", "POSTGRES_USER", "POSTGRES_PASSWORD"):
        monkeypatch.delenv(k, raising=False)
    with pytest.raises(KeyError):
        jdbc_settings()
    with pytest.raises(ValueError):
        export_to_database(spark.range(1), "t", mode="upsert", url="jdbc:none")
