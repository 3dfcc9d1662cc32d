"""Identity attribute decoding and organisation inference, checked against plain Python."""

import os
import pickle
import pickletools

import pytest

from cloudtally import jobs
from cloudtally.sources.identities import decode_attribute_blob
from tests.compare import duck, normalise, sql_rows
from cloudtally.plans import reference_sql
from cloudtally.sources.identities import decode_identities


def brute_decode(blob):
    """Independent decoder: reject any opcode that can reach code, then load."""
    if blob is None:
        return None
    try:
        ops = list(pickletools.genops(blob))
    except Exception:
        return None
    if any(op.name in ("GLOBAL", "STACK_GLOBAL", "REDUCE", "INST", "OBJ", "NEWOBJ", "NEWOBJ_EX",
                       "BUILD", "EXT1", "EXT2", "EXT4", "PERSID", "BINPERSID") for op, _, _ in ops):
        return None
    try:
        value = pickle.loads(blob, encoding="utf-8")
    except Exception:
        return None
    if not isinstance(value, dict) or not all(isinstance(k, str) and isinstance(v, str)
                                              for k, v in value.items()):
        return None
    return value


def brute_organisation(attrs):
    if attrs is None:
        return None
    keys = sorted(k for k in attrs if ("organi" in k or "orgini" in k) and "type" not in k)
    named = attrs[keys[-1]] if keys else None
    if named:
        return named
    mail = attrs.get("mail")
    if mail is None or "@" not in mail:
        return None
    return mail.split("@")[1]


class _Boom:
    def __reduce__(self):
        return (os.system, ("touch /tmp/cloudtally-should-not-exist",))


def test_decoder_cases(tmp_path):
    assert decode_attribute_blob(None) is None
    good = {"mail": "a@b", "organisation": " Ünï "}
    assert decode_attribute_blob(pickle.dumps(good, protocol=2)) == good
    assert decode_attribute_blob(pickle.dumps(good, protocol=2)[:-5]) is None
    assert decode_attribute_blob(pickle.dumps(["a"], protocol=2)) is None
    assert decode_attribute_blob(pickle.dumps({"a": 1}, protocol=2)) is None
    assert decode_attribute_blob(b"not a pickle") is None
    # A made-up hostile blob that would run a shell command if unpickled normally.
    hostile = pickle.dumps(_Boom(), protocol=2)
    assert decode_attribute_blob(hostile) is None
    assert not os.path.exists("/tmp/cloudtally-should-not-exist")
    # Python 2 style byte strings decode to text.
    py2 = b"\x80\x02}q\x00U\x04mailq\x01U\x03a@bq\x02s."
    assert decode_attribute_blob(py2) == {"mail": "a@b"}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_decode_identities_matches_python(spark, data_root, dataset):
    path = os.path.join(data_root, dataset)
    got = {r["id"]: r["attributes"] for r in jobs.decode_identities(spark, path).collect()}
    rows = duck(path).execute("SELECT id, shibboleth_attributes FROM identities").fetchall()
    want = {i: brute_decode(b) for i, b in rows}
    assert got == want


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_project_organisation_matches_python(spark, data_root, dataset):
    path = os.path.join(data_root, dataset)
    con = duck(path)
    contacts = sql_rows(con, reference_sql("project_contacts"))
    blobs = dict(con.execute("SELECT id, shibboleth_attributes FROM identities").fetchall())
    projects = {r[0] for r in con.execute("SELECT id FROM projects").fetchall()}
    want = normalise([(p, brute_organisation(brute_decode(blobs.get(ident))))
                      for p, _, _, ident in contacts if p in projects])
    got = normalise([tuple(r) for r in jobs.project_organisation(spark, path).collect()])
    assert got == want


def test_project_table_flags_and_quotas(spark, data_root):
    path = os.path.join(data_root, "odd")
    con = duck(path)
    table = {r["id"]: r for r in jobs.project_table(spark, path).collect()}
    projects = con.execute("SELECT id, name, enabled FROM projects").fetchall()
    assert set(table) == {p[0] for p in projects}
    owners = {r[0] for r in sql_rows(con, reference_sql("instance_owners"))}
    quotas = {r[0]: r[1:] for r in sql_rows(con, reference_sql("project_quotas"))}
    orgs = {r["project_id"]: r["organisation"] for r in jobs.project_organisation(spark, path).collect()}
    for pid, name, enabled in projects:
        row = table[pid]
        assert row["has_instances"] == (pid in owners)
        assert row["personal"] == (None if name is None else name.lower().startswith("pt-"))
        assert row["enabled"] == (None if enabled is None else enabled != 0)
        assert tuple(row[c] for c in ("quota_instances", "quota_vcpus", "quota_memory",
                                      "quota_volume_total", "quota_snapshot",
                                      "quota_volume_count")) == quotas[pid]
        assert row["organisation"] == orgs.get(pid)


def test_text_that_cannot_be_encoded_gives_null(spark):
    # Made-up attributes: half of a surrogate pair, beside a sound value.
    blobs = [(1, "u", bytearray(pickle.dumps({"mail": "\ud800"}, 2))), (2, "v", bytearray(pickle.dumps({"mail": "a@b"}, 2)))]
    rows = spark.createDataFrame(blobs, "id long, user_id string, shibboleth_attributes binary")
    got = {r["id"]: r["attributes"] for r in decode_identities(rows).collect()}
    assert got == {1: None, 2: {"mail": "a@b"}}
