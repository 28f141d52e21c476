"""A plain-Python model of the desk's service: requests applied one at a time in seq order.

It shares no code with the library.  Bodies are parsed with ``json`` keeping
number text as written; truthiness follows JavaScript (null, '', 0 and false
are missing).
"""

from __future__ import annotations

import datetime as dt
import decimal
import json

import duckdb

ROUTES = {
    ("POST", "/api/tickets"): "create_ticket",
    ("PATCH", "/api/tickets/:id/assessment"): "assessment",
    ("PATCH", "/api/tickets/:id/status"): "status",
    ("PATCH", "/api/tickets/:id/resolution"): "resolution",
    ("POST", "/api/tickets/:id/note"): "note",
    ("POST", "/api/agents"): "create_agent",
    ("DELETE", "/api/agents/:id"): "delete_agent",
    ("POST", "/api/carbon"): "create_credit",
    ("PATCH", "/api/carbon/:id/status"): "credit_status",
}
NEXT = {"Approved for Manager Review": "Manager Review", "Rejected": "Rejected",
        "More Information Required": "Pending Info"}
TICKET_LIMITS = {"customer_name": 100, "customer_phone": 30, "customer_region": 100, "serial_number": 50,
                 "product": 50, "issue_type": 100, "source": 50, "reporter_role": 50, "reported_by": 100,
                 "assigned_agent": 100, "priority": 20}
AGENT_LIMITS = {"name": 100, "role": 50, "region": 100, "phone": 30, "channel": 30, "email": 100}
CREDIT_LIMITS = {"product": 50, "serial_number": 50, "region": 100, "status": 30}


class Num(str):
    """A JSON number, kept as its text."""


def parse_body(body):
    if body is None:
        return None
    try:
        value = json.loads(body, parse_float=Num, parse_int=Num,
                           parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def truthy(body, key):
    if key not in body:
        return False
    v = body[key]
    if v is None or v is False or v == "":
        return False
    if isinstance(v, Num) and float(v) == 0:
        return False
    return True


def too_long(v, limit):
    t = text(v)
    return t is not None and len(t.rstrip(" ")) > limit


def load(sf_dir, table):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{sf_dir}/{table}.parquet')")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def requests(sf_dir):
    seen = {}
    for r in load(sf_dir, "api_requests"):
        seen.setdefault(r["seq"], r)
    out = []
    for seq in sorted(seen):
        r = seen[seq]
        kind = ROUTES.get((r["method"], r["route"]))
        out.append({"seq": seq, "ts": r["ts"], "kind": kind, "target_id": r["target_id"],
                    "body": parse_body(r["body"]), "raw": r["body"]})
    return out


def yy(ts: dt.datetime) -> str:
    return f"{ts.astimezone(dt.timezone.utc).year % 100:02d}"


class Desk:
    def __init__(self, sf_dir):
        self.tickets = {t["id"]: dict(t) for t in load(sf_dir, "tickets")}
        self.agents = {a["id"]: dict(a) for a in load(sf_dir, "agents")}
        self.credits = {c["id"]: dict(c) for c in load(sf_dir, "carbon_credits")}
        self.stored_ticket_refs = {t["ticket_ref"] for t in self.tickets.values()}
        self.stored_cc_refs = {c["cc_ref"] for c in self.credits.values()}
        self.requests = requests(sf_dir)

    # ticket commands against the stored tickets
    def replay(self, kinds=("assessment", "status", "resolution", "note")):
        state = {}
        verdicts = {}
        for r in self.requests:
            if r["kind"] not in kinds or r["body"] is None:
                continue
            b, k, tid = r["body"], r["kind"], r["target_id"]
            exists = tid in self.tickets
            err = None
            if k == "assessment":
                if not truthy(b, "decision"):
                    err = "Assessment decision is required"
                elif not isinstance(b["decision"], str) or b["decision"] not in NEXT:
                    err = "Invalid assessment decision"
            elif k == "resolution" and not truthy(b, "resolution"):
                err = "Resolution text is required."
            elif k == "note" and not truthy(b, "text"):
                err = "Note text is required."
            if err is None and not exists:
                err = "Ticket not found"
            notes = text(b.get("notes")) if truthy(b, "notes") else "None"
            v = {"ticket_id": tid, "accepted": err is None, "error": err, "event_text": None,
                 "new_status": None, "resolution": None, "alert": None}
            if err is None:
                s = state.setdefault(tid, {"status": self.tickets[tid]["status"],
                                           "resolution": self.tickets[tid]["resolution"], "touched": False})
                if k == "assessment":
                    d = b["decision"]
                    v["new_status"] = NEXT[d]
                    v["alert"] = d == "Approved for Manager Review"
                    v["event_text"] = {
                        "Approved for Manager Review":
                            f'Stage 2 Completed: CX Approved. Notes: "{notes}". Ownership transferred to Carbon Manager.',
                        "Rejected": f'Stage 2 Completed: CX Rejected. Reason: "{notes}".',
                        "More Information Required": f'Stage 2 Paused: CX requested info. Requirements: "{notes}".',
                    }[d]
                elif k == "status":
                    v["new_status"] = text(b.get("status"))
                    v["event_text"] = f"Status manually updated to: {v['new_status'] if v['new_status'] is not None else 'null'}"
                elif k == "resolution":
                    v["new_status"] = "Resolved"
                    v["resolution"] = text(b["resolution"])
                    v["event_text"] = f'Resolution logged and ticket closed: "{v["resolution"]}"'
                    s["resolution"] = v["resolution"]
                else:
                    v["event_text"] = f"Note added: {text(b['text'])}"
                if k != "note":
                    s["status"] = v["new_status"]
                    s["updated_at"] = r["ts"]
                    s["touched"] = True
            verdicts[r["seq"]] = v
        changed = {tid: s for tid, s in state.items() if s["touched"]}
        return verdicts, changed

    def create_tickets(self):
        counts = {}
        next_id = max(self.tickets) if self.tickets else 0
        results = {}
        for r in self.requests:
            if r["kind"] != "create_ticket" or r["body"] is None:
                continue
            b = r["body"]
            err = None
            if b.get("customer_name") is None:
                err = "not null"
            elif any(too_long(b.get(c), n) for c, n in TICKET_LIMITS.items()):
                err = "too long"
            if err:
                results[r["seq"]] = (False, None, None)
                continue
            y = yy(r["ts"])
            if y not in counts:
                counts[y] = sum(1 for ref in self.stored_ticket_refs if f"-{y}-" in ref)
            counts[y] += 1
            it = b.get("issue_type")
            prefix = "RPL" if it == "Replacement Request" else (
                "RPR" if it in ("Damaged Unit", "Technical Malfunction", "Stove Not Igniting") else "TKT")
            ref = f"{prefix}-{y}-{counts[y]:03d}"
            if ref in self.stored_ticket_refs:
                results[r["seq"]] = (False, None, None)
                continue
            next_id += 1
            results[r["seq"]] = (True, ref, next_id)
        return results

    def create_credits(self):
        counts = {}
        next_id = max(self.credits) if self.credits else 0
        results = {}
        for r in self.requests:
            if r["kind"] != "create_credit" or r["body"] is None:
                continue
            b = r["body"]
            ok = truthy(b, "credits_issued")
            amount = None
            if ok:
                t = text(b["credits_issued"]).strip(" ")
                try:
                    if not t or t.lower() in ("nan", "inf", "infinity", "-inf", "+inf", "-nan", "+nan",
                                               "-infinity", "+infinity") or "_" in t:
                        raise decimal.InvalidOperation
                    amount = decimal.Decimal(t).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
                    ok = abs(amount) < 100_000_000
                except (decimal.InvalidOperation, ValueError):
                    ok = False
            if ok and any(too_long(b.get(c), n) for c, n in CREDIT_LIMITS.items()):
                ok = False
            if not ok:
                results[r["seq"]] = (False, None, None, None, None)
                continue
            y = yy(r["ts"])
            if y not in counts:
                counts[y] = sum(1 for ref in self.stored_cc_refs if ref.startswith(f"CC-{y}-"))
            counts[y] += 1
            ref = f"CC-{y}-{counts[y]:03d}"
            if ref in self.stored_cc_refs:
                results[r["seq"]] = (False, None, None, None, None)
                continue
            next_id += 1
            st = text(b.get("status"))
            results[r["seq"]] = (True, next_id, ref, amount, "Pending" if st in (None, "") else st)
        return results

    def create_agents(self):
        next_id = max(self.agents) if self.agents else 0
        results = {}
        for r in self.requests:
            if r["kind"] != "create_agent" or r["body"] is None:
                continue
            b = r["body"]
            ok = truthy(b, "name") and truthy(b, "role") and not any(
                too_long(b.get(c), n) for c, n in AGENT_LIMITS.items())
            if ok:
                next_id += 1
            results[r["seq"]] = (ok, next_id if ok else None)
        return results

    def delete_agents(self):
        alive = set(self.agents)
        results = {}
        for r in self.requests:
            if r["kind"] != "delete_agent" or r["body"] is None and r["raw"] is not None:
                continue
            tid = r["target_id"]
            ok = tid in alive
            if ok:
                alive.discard(tid)
            results[r["seq"]] = (tid, ok)
        return results

    def credit_status(self):
        last = {}
        for r in self.requests:
            if r["kind"] != "credit_status" or r["body"] is None:
                continue
            if r["target_id"] in self.credits:
                last[r["target_id"]] = text(r["body"].get("status"))
        return last
