"""Workflow jobs compared with the one-request-at-a-time service model on the odd and sf0.01 tables."""

from __future__ import annotations

import decimal
import os

import pytest

from service_model import Desk

from deskline.plans import requests as request_plans
from deskline.plans import workflow as jobs

TABLE_SETS = ["odd", "sf0.01"]


@pytest.fixture(scope="module", params=TABLE_SETS)
def desk(request, data_root):
    location = os.path.join(data_root, request.param)
    return location, Desk(location)


def _utc(ts):
    import datetime as dt
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def test_command_replay_matches_model(spark, desk):
    location, model = desk
    _, changed = model.replay()
    got = {r["id"]: r for r in jobs.ticket_command_replay(spark, location).collect()}
    assert set(got) == set(changed)
    for tid, s in changed.items():
        assert got[tid]["status"] == s["status"], tid
        assert got[tid]["resolution"] == s["resolution"], tid
        assert _utc(got[tid]["updated_at"]) == _utc(s["updated_at"]), tid


@pytest.mark.parametrize("kind,fn", [("assessment", jobs.ticket_assess_batch), ("status", jobs.ticket_status_batch),
                                     ("resolution", jobs.ticket_resolve_batch), ("note", jobs.ticket_note_batch)])
def test_command_batches_match_model(spark, desk, kind, fn):
    location, model = desk
    verdicts, _ = model.replay(kinds=(kind,))
    got = {r["seq"]: r.asDict() for r in fn(spark, location).collect()}
    assert set(got) == set(verdicts)
    for seq, v in verdicts.items():
        g = got[seq]
        assert g["accepted"] == v["accepted"] and g["error"] == v["error"], (seq, g, v)
        assert g["event_text"] == v["event_text"], seq
        if kind == "assessment":
            assert g["next_status"] == v["new_status"] and g["alert"] == v["alert"]
        if kind == "status":
            assert g["new_status"] == v["new_status"]
        if kind == "resolution":
            assert g["resolution"] == v["resolution"]


def test_ticket_creation_matches_model(spark, desk):
    location, model = desk
    expected = model.create_tickets()
    got = {r["seq"]: (r["accepted"], r["ticket_ref"], r["id"], r["error"])
           for r in jobs.ticket_create_batch(spark, location).collect()}
    assert set(got) == set(expected)
    for seq, (ok, ref, tid) in expected.items():
        assert got[seq][:3] == (ok, ref, tid), (seq, got[seq], expected[seq])
        assert (got[seq][3] is None) == ok


def test_credit_creation_matches_model(spark, desk):
    location, model = desk
    expected = model.create_credits()
    got = {r["seq"]: r for r in jobs.carbon_create_batch(spark, location).collect()}
    assert set(got) == set(expected)
    for seq, (ok, cid, ref, amount, status) in expected.items():
        g = got[seq]
        assert (g["accepted"], g["id"], g["cc_ref"], g["status"]) == (ok, cid, ref, status), (seq, g)
        if ok:
            assert decimal.Decimal(g["credits_issued"]) == amount


def test_agent_jobs_match_model(spark, desk):
    location, model = desk
    created = model.create_agents()
    got = {r["seq"]: (r["accepted"], r["id"]) for r in jobs.agent_create_batch(spark, location).collect()}
    assert got == created
    deleted = model.delete_agents()
    got = {r["seq"]: (r["agent_id"], r["deleted"]) for r in jobs.agent_delete_batch(spark, location).collect()}
    assert got == deleted


def test_credit_status_matches_model(spark, desk):
    location, model = desk
    expected = model.credit_status()
    got = {r["id"]: r["status"] for r in jobs.carbon_status_batch(spark, location).collect()}
    assert got == expected


def test_surrogate_ids_match_sql(spark, desk):
    from oracle import assert_same
    location, _ = desk
    assert_same(request_plans.surrogate_id_assign(spark, location), location, request_plans.SURROGATE_IDS_SQL)
