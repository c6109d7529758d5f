"""Plain-Python versions of the warehouse rules, used to check the Spark jobs.

They read the raw tables with pandas and apply each rule record by record,
the slow and obvious way.  Only small folders are fed to them.
"""

from __future__ import annotations

import datetime as dt
import json
import unicodedata
from collections import defaultdict
from decimal import Decimal, InvalidOperation

import pandas as pd
import regex

UTC = dt.timezone.utc


def read(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def parse_obj(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, dict) else None


def reason(text):
    if text is None:
        return "null"
    try:
        v = json.loads(text)
    except (ValueError, TypeError):
        return "not_json"
    return None if isinstance(v, dict) else "not_object"


def first_copies(df):
    """Valid records, each distinct text once at its smallest (partition, offset)."""
    best = {}
    for p, o, t, v in zip(df.kafka_partition, df.kafka_offset, df.kafka_time, df.value):
        if v is None:
            continue
        key = v
        if key not in best or (p, o) < best[key][:2]:
            best[key] = (int(p), int(o), t)
    out = []
    for v, (p, o, t) in best.items():
        obj = parse_obj(v)
        if obj is not None:
            out.append((p, o, t, obj))
    return out


def s(x):
    """Text of a JSON scalar as the warehouse reads it."""
    if x is None:
        return None
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, str):
        return x
    if isinstance(x, (dict, list)):
        return json.dumps(x)
    return str(x)


def num(x):
    if x is None:
        return None
    try:
        d = Decimal(str(x).strip())
    except (InvalidOperation, ValueError):
        return None
    return d


def bigint(x):
    d = num(x)
    if d is None or not d.is_finite() or d != d.to_integral_value():
        return None
    return int(d)


def money(x):
    d = num(x)
    if d is None or not d.is_finite():
        return None
    return d.quantize(Decimal("0.01"))


def get(obj, *path):
    for p in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(p)
    return obj


def ms_to_dt(ms):
    return None if ms is None else dt.datetime.fromtimestamp(ms / 1000, UTC)


def utc_day(ms):
    return None if ms is None else ms_to_dt(ms).date()


def log_records(folder):
    recs = []
    for p, o, t, obj in first_copies(read(folder, "app_log")):
        ts = bigint(get(obj, "ts"))
        recs.append(dict(p=p, o=o, kt=t, obj=obj, ts=ts, mid=s(get(obj, "common", "mid")),
                         claim=s(get(obj, "common", "is_new"))))
    return recs


def _key(r):
    return (r["ts"] is None, r["ts"] if r["ts"] is not None else 0, r["p"], r["o"])


def repair(recs):
    first = {}
    for r in recs:
        if r["mid"] is None:
            continue
        if r["mid"] not in first or _key(r) < _key(first[r["mid"]]):
            first[r["mid"]] = r
    for r in recs:
        c = r["claim"]
        if r["mid"] is None or c != "1":
            r["is_new"] = c
        else:
            f = first[r["mid"]]
            r["is_new"] = "1" if (f["claim"] == "1" and utc_day(r["ts"]) == utc_day(f["ts"])) else "0"
    return recs


def present(obj, k):
    return obj.get(k) is not None


def kind(obj):
    if present(obj, "start"):
        return "start"
    if present(obj, "appVideo"):
        return "video"
    if present(obj, "page"):
        return "page"
    return None


def log_split(folder):
    out = []
    for r in repair(log_records(folder)):
        obj, k = r["obj"], kind(r["obj"])
        base = (r["p"], r["o"])
        if k:
            out.append((*base, k, None, r["mid"], r["is_new"], r["ts"]))
        if present(obj, "err"):
            out.append((*base, "error", None, r["mid"], r["is_new"], r["ts"]))
        if k == "page":
            disp = obj.get("displays")
            if isinstance(disp, list):
                for i, _ in enumerate(disp):
                    out.append((*base, "display", i, r["mid"], r["is_new"], r["ts"]))
            acts = obj.get("actions")
            if isinstance(acts, list):
                for i, a in enumerate(acts):
                    ats = bigint(get(a, "ts")) if isinstance(a, dict) else None
                    out.append((*base, "action", i, r["mid"], r["is_new"], ats if ats is not None else r["ts"]))
    return out


def quarantine(folder):
    df = read(folder, "app_log")
    return [(int(p), int(o), v, reason(v)) for p, o, v in zip(df.kafka_partition, df.kafka_offset, df.value)
            if reason(v)]


def pages(folder):
    return [r for r in repair(log_records(folder)) if kind(r["obj"]) == "page"]


def session_sources(folder):
    best = {}
    for r in log_records(folder):
        sid = s(get(r["obj"], "common", "sid"))
        if sid is None or sid == "":
            continue
        if sid not in best or _key(r) < _key(best[sid]):
            best[sid] = r
    return {sid: s(get(r["obj"], "common", "sc")) for sid, r in best.items()}


def unique_visitors(folder):
    best = {}
    for r in pages(folder):
        uid = s(get(r["obj"], "common", "uid"))
        if uid is None or uid == "" or r["ts"] is None:
            continue
        k = (uid, utc_day(r["ts"]))
        if k not in best or _key(r) < _key(best[k]):
            best[k] = r
    return best


def bounces(folder, within_ms=3000):
    by_mid = defaultdict(list)
    for r in pages(folder):
        if r["mid"]:
            by_mid[r["mid"]].append(r)
    out = []
    for rows in by_mid.values():
        rows.sort(key=_key)
        for i, r in enumerate(rows):
            lp = get(r["obj"], "page", "last_page_id")
            if not (lp is None or lp == ""):
                continue
            nxt = rows[i + 1] if i + 1 < len(rows) else None
            if nxt is None:
                out.append(r)
                continue
            nlp = get(nxt["obj"], "page", "last_page_id")
            if nlp is None or nlp == "" or (nxt["ts"] is not None and r["ts"] is not None
                                            and nxt["ts"] - r["ts"] >= within_ms):
                out.append(r)
    return out


def changelog(folder, feed="db_changes"):
    out = []
    for p, o, t, obj in first_copies(read(folder, feed)):
        data = obj.get("data")
        if obj.get("database") != "campus" or obj.get("type") not in ("insert", "update", "bootstrap-insert"):
            continue
        if not isinstance(data, dict):
            continue
        out.append(dict(p=p, o=o, table=obj.get("table"), type=obj.get("type"), ts=bigint(obj.get("ts")),
                        data={k: s(v) for k, v in data.items()}))
    return out


def tokens(text, words=frozenset()):
    norm = unicodedata.normalize("NFKC", text).lower()
    return set(regex.findall(r"[\p{L}\p{N}]+", norm))


def config_records(folder):
    out = []
    for p, o, t, obj in first_copies(read(folder, "config_changes")):
        if obj.get("op") is None:
            continue
        out.append(dict(p=p, o=o, op=obj.get("op"), ts_ms=bigint(obj.get("ts_ms")),
                        table=get(obj, "source", "table"), before=obj.get("before"), after=obj.get("after")))
    return out


def dimension_sync(folder):
    rules = defaultdict(list)
    for r in config_records(folder):
        if r["table"] != "table_process" or r["ts_ms"] is None:
            continue
        if r["op"] in ("r", "c", "u") and isinstance(r["after"], dict):
            rules[r["after"].get("source_table")].append((r["ts_ms"], r["p"], r["o"], r["after"]))
        elif r["op"] == "d" and isinstance(r["before"], dict):
            rules[r["before"].get("source_table")].append((r["ts_ms"], r["p"], r["o"], None))
    for v in rules.values():
        v.sort(key=lambda x: x[:3])
    best = {}
    for c in changelog(folder, "catalog_changes"):
        hist = rules.get(c["table"], [])
        t = None if c["ts"] is None else c["ts"] * 1000
        rule = None
        for ts_ms, _, _, after in hist:
            if t is not None and ts_ms <= t:
                rule = after
        if rule is None:
            continue
        cols = []
        for x in (rule.get("sink_columns") or "").split(","):
            x = x.strip()
            if x and x not in cols:
                cols.append(x)
        pk_col = rule.get("sink_pk") or "id"
        pk = c["data"].get(pk_col)
        if pk is None:
            continue
        pk = str(bigint(pk)) if bigint(pk) is not None else pk
        key = (rule.get("sink_table"), pk)
        order = (c["ts"] is None, c["ts"] or 0, c["p"], c["o"])
        if key not in best or order > best[key][0]:
            best[key] = (order, {k: c["data"].get(k) for k in cols})
    return {k: v[1] for k, v in best.items()}


def dim(dims, table):
    return {bigint(pk): row for (t, pk), row in dims.items() if t == table}


def order_facts(folder, within=10):
    ch = changelog(folder)
    sessions = session_sources(folder)
    sources = {int(i): site for i, site in zip(read(folder, "source_snapshot").id, read(folder, "source_snapshot").source_site)}
    prov = {int(i): n for i, n in zip(read(folder, "province_snapshot").id, read(folder, "province_snapshot").name)}
    lines = {}
    for c in ch:
        if c["table"] == "order_detail" and c["type"] == "insert":
            lid = bigint(c["data"].get("id"))
            if lid is None:
                continue
            k = (c["ts"] is None, c["ts"] or 0, c["p"], c["o"])
            if lid not in lines or k < lines[lid][0]:
                lines[lid] = (k, c)
    orders = defaultdict(list)
    for c in ch:
        if c["table"] == "order_info" and c["type"] == "insert":
            orders[bigint(c["data"].get("id"))].append(c)
    out = {}
    for lid, (_, c) in lines.items():
        d = c["data"]
        oid = bigint(d.get("order_id"))
        cands = [o for o in orders.get(oid, []) if o["ts"] is not None and c["ts"] is not None
                 and abs(o["ts"] - c["ts"]) <= within]
        if oid is None or not cands:
            continue
        o = min(cands, key=lambda o: (o["ts"], o["p"], o["o"]))
        sid = o["data"].get("session_id")
        if sid not in sessions:
            continue
        sc = sessions[sid]
        if bigint(sc) not in sources:
            continue
        pid = bigint(o["data"].get("province_id"))
        if pid not in prov:
            continue
        out[lid] = dict(order_id=oid, user_id=bigint(d.get("user_id")), course_id=bigint(d.get("course_id")),
                        province_id=pid, source_code=sc, amount=money(d.get("final_amount")), ts=c["ts"])
    return out


def payment_facts(folder, within=1800):
    lines = order_facts(folder)
    pays = {}
    for c in changelog(folder):
        if c["table"] == "payment_info" and bigint(c["data"].get("payment_status")) == 1602:
            oid = bigint(c["data"].get("order_id"))
            if oid is None:
                continue
            k = (c["ts"] is None, c["ts"] or 0, c["p"], c["o"])
            if oid not in pays or k < pays[oid][0]:
                pays[oid] = (k, c)
    out = {}
    for lid, l in lines.items():
        if l["order_id"] in pays:
            p = pays[l["order_id"]][1]
            if p["ts"] is not None and p["ts"] - within <= l["ts"] <= p["ts"]:
                out[lid] = p["ts"]
    return out


def exam_answers(folder):
    dims = dimension_sync(folder)
    papers = dim(dims, "dim_test_paper")
    pq = {}
    for pk, row in dim(dims, "dim_test_paper_question").items():
        k = (bigint(row.get("paper_id")), bigint(row.get("question_id")))
        if k not in pq or pk > pq[k][0]:
            pq[k] = (pk, money(row.get("score")))
    out = []
    for c in changelog(folder):
        if c["table"] == "test_exam_question" and c["type"] == "insert":
            d = c["data"]
            pid = bigint(d.get("paper_id"))
            if pid not in papers:
                continue
            qid = bigint(d.get("question_id"))
            out.append(dict(p=c["p"], o=c["o"], user=bigint(d.get("user_id")), q=qid, ts=c["ts"],
                            ok=d.get("is_correct"), course=bigint(papers[pid].get("course_id")),
                            value=pq.get((pid, qid), (None, None))[1]))
    return out


def answer_flags(folder):
    rows = exam_answers(folder)
    by = defaultdict(list)
    for r in rows:
        by[(r["user"], r["q"])].append(r)
    out = []
    for v in by.values():
        v.sort(key=lambda r: (r["ts"] is None, r["ts"] or 0, r["p"], r["o"]))
        seen_ok = False
        for i, r in enumerate(v):
            first_ok = r["ok"] == "1" and not seen_ok
            seen_ok = seen_ok or r["ok"] == "1"
            out.append((r["p"], r["o"], i == 0, first_ok))
    return out


def late_rows(folder, window_ms=5000, delay_ms=15000):
    ps = pages(folder)
    out = []
    arr = sorted(((r["kt"], r) for r in ps), key=lambda x: x[0])
    for kt, r in arr:
        earlier = [x["ts"] for t, x in arr if t < kt and x["ts"] is not None]
        if not earlier or r["ts"] is None:
            continue
        wm = max(earlier) - delay_ms
        end = (r["ts"] // window_ms + 1) * window_ms
        if end <= wm:
            out.append((r["p"], r["o"]))
    return out
