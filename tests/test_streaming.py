"""Streaming ingest over landing files made by the test."""

import datetime as dt
import json

import pytest

from fundwise import config
from fundwise.plans.ingest import empty_projects, ingest
from fundwise.plans.runs import PROJECTS, bucket_projects, init_warehouse
from fundwise.storage import Warehouse
from fundwise.streaming import stream_api, stream_ingest
from tests.test_ingest import pages_df

RUN_TS = dt.datetime(2027, 1, 1)


def page(records):
    return json.dumps({"PublicAssistanceFundedProjectsDetails": records})


# Made-up records: key 1/"1" changes over time; page 3 is landed again later.
BODIES = [
    page([{"disasterNumber": 1, "pwNumber": "1", "county": "A", "projectAmount": 1}]),
    page([{"disasterNumber": 1, "pwNumber": "2", "county": "B"}]),
    page([{"disasterNumber": 1, "pwNumber": "1", "county": "C", "projectAmount": "2.5"}]),
    page([{"disasterNumber": 2, "pwNumber": "9", "county": "D"}]),
]


def land(spark, folder, start, bodies):
    pages_df(spark, bodies, start_id=start).coalesce(1).write.parquet(folder)


def warehouse(spark, bucketed):
    wh = Warehouse(spark, config.scratch_path(spark, "stream-wh"))
    staging = wh.stage()
    staging.write(PROJECTS, empty_projects(spark))
    staging.publish()
    if bucketed:
        bucket_projects(wh, 8)
    return wh


@pytest.mark.parametrize("bucketed", [False, True])
def test_stream_resumes_and_ignores_relanded_pages(spark, bucketed):
    root = config.scratch_path(spark, "stream")
    wh = warehouse(spark, bucketed)
    land(spark, f"{root}/landing/a", 1, BODIES[:2])
    stream_ingest(spark, f"{root}/landing", wh, f"{root}/checkpoint", RUN_TS).awaitTermination()
    land(spark, f"{root}/landing/b", 3, BODIES[2:])
    land(spark, f"{root}/landing/c", 3, BODIES[2:3])  # page 3 landed a second time
    stream_ingest(spark, f"{root}/landing", wh, f"{root}/checkpoint", RUN_TS).awaitTermination()
    # A restart with nothing new changes nothing.
    before = wh.version()
    stream_ingest(spark, f"{root}/landing", wh, f"{root}/checkpoint", RUN_TS).awaitTermination()
    assert wh.version() == before

    out = config.scratch_path(spark, "stream-batch")
    ingest(spark, pages_df(spark, BODIES), empty_projects(spark), out)
    streamed, batch = wh.read(PROJECTS), spark.read.parquet(out)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert {r.county for r in streamed.where("pw_number = '1'").collect()} == {"C"}


def test_bad_batch_stops_the_stream_and_publishes_nothing(spark):
    root = config.scratch_path(spark, "stream-bad")
    wh = warehouse(spark, False)
    land(spark, f"{root}/landing/a", 1, [page([{"disasterNumber": 1, "pwNumber": "None"}])])
    before = wh.manifest()
    query = stream_ingest(spark, f"{root}/landing", wh, f"{root}/checkpoint", RUN_TS)
    with pytest.raises(Exception):
        query.awaitTermination()
    assert wh.manifest() == before


def test_api_stream_asks_for_nothing_twice(spark, tmp_path):
    calls = tmp_path / "api"
    calls.mkdir()
    warehouse = init_warehouse(spark, f"{tmp_path}/warehouse", dt.date(2027, 1, 1), dt.datetime(2027, 1, 1))
    options = {"url": f"fake://growing?folder={calls}", "transport": "tests.fake_api:serve", "streams": "3"}
    for total in (730, 730, 1002):  # each turn is a restart from the checkpoint
        (calls / "total").write_text(str(total))
        stream_api(spark, options, warehouse, f"{tmp_path}/checkpoint", dt.datetime(2027, 1, 1)).awaitTermination()
        assert warehouse.read("public_assistance_projects").count() == total
    requests = sorted(tuple(map(int, f.name.split("-")[:2])) for f in calls.iterdir() if f.name != "total")
    # Together the requests cover every record once.
    assert [skip for skip, _ in requests] == [0, *(skip + top for skip, top in requests)][:-1]
    assert sum(requests[-1]) == 1002
