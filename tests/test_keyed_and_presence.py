"""Upsert and presence folding: properties and small topology cases."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cloudtally import jobs
from cloudtally.operators.keyed import latest_per_key, merge_by_key, merge_newest, upsert
from cloudtally.operators.presence import advance_presence
from cloudtally.plans import topology
from cloudtally.sources.tables import SOURCE_SCHEMAS
from tests.compare import normalise

D = dt.datetime


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_upsert_replaces_by_null_safe_key_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, None, "a"), (2, "z", "b"), (3, "z", "c")],
                                   "id int, zone string, v string")
    batch = spark.createDataFrame([(1, None, "A"), (2, "y", "B"), (2, "y", "B2")],
                                  "id int, zone string, v string")
    once = upsert(target, batch, ["id", "zone"], order="v")
    assert rows(once) == normalise([(1, None, "A"), (2, "z", "b"), (2, "y", "B2"), (3, "z", "c")])
    twice = upsert(once, batch, ["id", "zone"], order="v")
    assert rows(twice) == rows(once)
    assert rows(upsert(target, batch.limit(0), ["id", "zone"])) == rows(target)
    merged = merge_by_key(target, latest_per_key(batch, ["id", "zone"], "v"), ["id", "zone"])
    assert rows(merged) == rows(once) and merged.columns == target.columns


def test_latest_per_key_handles_repeats_and_null_keys(spark):
    df = spark.createDataFrame([("u", 1, "old"), ("u", 2, "new"), ("u", 2, "new"), (None, 5, "x")],
                               "uuid string, t int, v string")
    assert rows(latest_per_key(df, "uuid", "t")) == normalise([(None, 5, "x"), ("u", 2, "new")])


def test_merging_the_newest_rows_equals_choosing_among_all(spark):
    cols = "uuid string, t int, v string"
    target = spark.createDataFrame([("a", 5, "kept"), ("b", 1, "old"), ("c", 3, "x"), (None, 1, "n"), ("e", None, "u")], cols)
    batch = spark.createDataFrame([("a", 4, "late"), ("b", 2, "newer"), ("b", 3, "newest"), ("c", 3, "y"), (None, 2, "m"),
                                   ("d", 1, "first"), ("d", 1, "first"), ("e", None, "v")], cols)
    for new in (batch, batch.limit(0)):
        merged = merge_newest(target, new, "uuid", "t")
        assert rows(merged) == rows(latest_per_key(target.unionByName(new), "uuid", "t"))


def test_presence_fold_in_two_runs_equals_rebuild(spark, data_root, scratch):
    log = jobs.membership_log(spark, os.path.join(data_root, "odd")).filter("availability_zone != ''")
    keys = ["id", "availability_zone", "host"]
    sightings, polls = log.select("snapshot_at", *keys), log.select("snapshot_at").distinct()
    stamps = sorted(r[0] for r in polls.collect())
    later = F.col("snapshot_at") > F.lit(stamps[len(stamps) // 2])
    advance_presence(None, sightings.filter(~later), polls.filter(~later), keys).write.parquet(f"{scratch}/state")
    state = spark.read.parquet(f"{scratch}/state")
    folded = advance_presence(state, sightings.filter(later), polls.filter(later), keys)
    assert rows(folded) == rows(advance_presence(None, sightings, polls, keys).select(*folded.columns))


def test_presence_marks_vanished_keys_at_the_next_poll(spark):
    sightings = spark.createDataFrame(
        [(D(2020, 1, 1), "a"), (D(2020, 1, 1), "b"), (D(2020, 1, 2), "a"), (D(2020, 1, 4), "c")],
        "snapshot_at timestamp_ntz, host string")
    polls = spark.createDataFrame([(D(2020, 1, d),) for d in (1, 2, 3, 4)], "snapshot_at timestamp_ntz")
    got = rows(advance_presence(None, sightings, polls, ["host"]).select("host", "last_seen", "active"))
    assert got == normalise([("a", D(2020, 1, 3), False), ("b", D(2020, 1, 2), False),
                             ("c", D(2020, 1, 4), True)])


def _listing(spark, aggregates, hypervisors, at):
    schema = SOURCE_SCHEMAS["compute_listings"]
    return spark.createDataFrame([(at, aggregates, hypervisors)], schema)


def test_hosts_take_the_zone_of_their_group_or_else_of_their_cell(spark):
    t0 = D(2016, 1, 1)
    aggs = [
        ("1", "agg1", "az1", t0, None, False, ["test01", "test02", "test03"]),
        ("2", "agg2", "az2", t0, None, False, ["test04", "test05", "test06"]),
        ("3", "agg3", None, t0, None, False, ["test-1", "test-2", "test-3"]),
        ("4", "agg4", None, t0, None, False, ["prod-01", "prod-02", "prod-03"]),
        ("5", "agg5", None, t0, t0, True, ["s101", "s102", "s103"]),
    ]
    hyps = [(f"top!test!test-1@{n}", f"test0{i}.example.com", f"10.0.0.{i}", 32, 262144, 2000)
            for i, n in zip(range(1, 6), (1, 1, 3, 4, 5))]
    listing = _listing(spark, aggs, hyps, D(2016, 2, 1))
    groups = {r["id"]: r for r in topology.aggregate_table(listing).collect()}
    assert len(groups) == 5 and groups[1]["active"] and not groups[5]["active"]
    assert topology.aggregate_host_presence(listing).count() == 6
    zones = {r["host"]: r["availability_zone"] for r in topology.host_zones(listing).collect()}
    assert zones["test01"] == "az1" and zones["test05"] == "az2"
    hv = {r["host"]: r["availability_zone"] for r in topology.hypervisor_presence(listing).collect()}
    assert len(hv) == 5 and hv["test01"] == "az1" and hv["test05"] == "az2"
    unmapped = _listing(spark, aggs[:1], hyps, D(2016, 2, 1))
    hv2 = {r["host"]: r["availability_zone"] for r in topology.hypervisor_presence(unmapped).collect()}
    assert hv2["test05"] == "test!test-1"


def test_memberships_from_stored_tables_are_those_of_the_latest_listing(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    got = jobs.memberships_from_tables(spark, path)
    assert rows(got.select("id", "availability_zone", "host")) == rows(
        jobs.reload_memberships(spark, path).select("id", "availability_zone", "host"))
    names = {(r["id"], r["availability_zone"]): r["name"] for r in jobs.aggregate_table(spark, path).collect()}
    assert all(r["aggregate_name"] == names[r["id"], r["availability_zone"]] for r in got.collect())


def test_one_listing_marks_its_keys_active_and_the_others_inactive(spark):
    stored = spark.createDataFrame([("a", D(2020, 1, 1), True), ("b", D(2020, 1, 1), True), ("c", D(2019, 1, 1), False)],
                                   "host string, last_seen timestamp_ntz, active boolean")
    listed = spark.createDataFrame([(D(2020, 1, 2), "a"), (D(2020, 1, 2), "d")], "snapshot_at timestamp_ntz, host string")
    got = advance_presence(stored, listed, listed.select("snapshot_at"), ["host"])
    assert rows(got.select("host", "last_seen", "active")) == normalise([
        ("a", D(2020, 1, 2), True), ("b", D(2020, 1, 2), False), ("c", D(2019, 1, 1), False), ("d", D(2020, 1, 2), True)])


def test_failed_latest_listing_fails_zone_lookup(spark):
    import pytest
    listing = _listing(spark, None, [], D(2016, 2, 1))
    with pytest.raises(Exception, match="aggregate listing failed"):
        topology.host_zones(listing).collect()


def test_restamp_moves_hosts_to_current_zone(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    restamped = jobs.restamp_zones(spark, path)
    zones = {r["host"]: r["availability_zone"] for r in jobs.host_zones(spark, path).collect()}
    for r in restamped.collect():
        if r["host"] in zones:
            assert r["availability_zone"] == zones[r["host"]]
    keys = restamped.groupBy("id", "availability_zone", "host").count()
    assert keys.filter("count > 1").count() == 0


def test_nodes_in_service_or_changed_become_hypervisors(spark, data_root):
    path = os.path.join(data_root, "odd")
    nodes = spark.read.parquet(f"{path}/compute_nodes.parquet").collect()
    recent = [n for n in nodes if n["deleted_at"] is None or n["deleted_at"] > jobs.WATERMARK
              or (n["updated_at"] or D.min) > jobs.WATERMARK]
    got = jobs.hypervisors_from_nodes(spark, path).collect()
    assert 0 < len(got) == len(recent) < len(nodes)
    assert {(r["id"], r["availability_zone"], r["host"]) for r in got} == {
        (n["id"], "nova", n["hypervisor_hostname"].split(".")[0]) for n in recent}
    assert len(jobs.hypervisors_from_nodes(spark, path, since=None).collect()) == len(nodes)
