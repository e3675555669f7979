"""A slow, obviously-correct Python model of the log rules, used as the test oracle.

Everything here loops over plain rows; nothing is shared with the library.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq


def load(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def distinct_by(rows, key):
    seen, out = set(), []
    for r in rows:
        if r[key] not in seen:
            seen.add(r[key])
            out.append(r)
    return out


class Raw(str):
    """Number text as written."""


def parse(text):
    """JSON with objects as lists of pairs and numbers as their text, or a failure marker."""
    try:
        return True, json.loads(text, object_pairs_hook=lambda p: ("obj", list(p)),
                                parse_float=Raw, parse_int=Raw, parse_constant=Raw)
    except Exception:
        return False, None


def is_obj(v):
    return isinstance(v, tuple) and len(v) == 2 and v[0] == "obj"


def get(v, key):
    if not is_obj(v):
        return None
    found = None
    for k, x in v[1]:
        if k == key:
            found = (x,)
    return found


def canon(v):
    """Comparable form: numbers by value (NaN kept as a marker), order kept."""
    if is_obj(v):
        return ("obj", tuple((k, canon(x)) for k, x in v[1]))
    if isinstance(v, list):
        return tuple(canon(x) for x in v)
    if isinstance(v, Raw):
        f = float(v)
        return ("num", "nan" if math.isnan(f) else f)
    return v


def canon_text(text):
    ok, v = parse(text)
    assert ok, text
    return canon(v)


def int_of(node):
    if node is None:
        return None
    v = node[0]
    if isinstance(v, Raw) and re.fullmatch(r"-?\d+", v):
        return int(v)
    return None


def order_key(r):
    return (r["call_seq"], r["call_id"])


def heads(calls):
    """request -> dict(handle, start_status, last_post)."""
    out = defaultdict(dict)
    for r in sorted(calls, key=order_key):
        if r["method"] != "POST":
            continue
        h = out[r["request_id"]]
        h["last_post"] = r
        if r["status"] in (200, 201):
            h["handle"] = r
        if r["status"] in (200, 201, 204):
            h["start_status"] = r["status"]
    return out


def total_pages(h):
    if "handle" not in h:
        return None
    ok, v = parse(h["handle"]["body"])
    return int_of(get(get(v, "metadata")[0], "total_pages")) if ok and get(v, "metadata") else None


def first_pages(calls):
    """(request, k) -> winning GET row, for any integer current_page."""
    best = {}
    for r in calls:
        if r["method"] != "GET" or r["status"] != 200 or r["body"] is None:
            continue
        ok, v = parse(r["body"])
        if not ok or not is_obj(v):
            continue
        md = get(v, "metadata")
        k = int_of(get(md[0], "current_page")) if md else None
        if k is None or not (-2**31 <= k < 2**31):
            continue
        key = (r["request_id"], k)
        if key not in best or order_key(r) < order_key(best[key]):
            best[key] = r
    return best


def declared_pages(calls):
    hs = heads(calls)
    out = {}
    for (rid, k), r in first_pages(calls).items():
        tp = total_pages(hs.get(rid, {}))
        if tp is not None and 1 <= k <= tp:
            out[(rid, k)] = r
    return out


def transactions(body):
    ok, v = parse(body)
    node = get(v, "transactions") if ok else None
    if node is None or not isinstance(node[0], list):
        return None
    return node[0]


def page_records(calls):
    out = []
    for (rid, k), r in declared_pages(calls).items():
        tx = transactions(r["body"])
        for i, item in enumerate(tx or []):
            out.append({"request_id": rid, "page": k, "record_pos": i, "record": canon(item),
                        "item": item, "called_at": r["called_at"], "call_id": r["call_id"]})
    return out


def report_scan(requests, calls):
    hs = heads(calls)
    pages = declared_pages(calls)
    out = []
    for rid in sorted({r["request_id"] for r in requests}):
        h = hs.get(rid, {})
        if "start_status" in h:
            st = h["start_status"]
            body = None if st == 204 else h["handle"]["body"]
            out.append((rid, 0, None, st, body, None))
            if st == 204:
                continue
        else:
            lp = h.get("last_post")
            st = lp["status"] if lp else None
            out.append((rid, 0, None, st, lp["body"] if lp else None,
                        f"http_{st}" if st is not None else "no_response"))
            continue
        tp = total_pages(h) or 0
        for k in range(1, tp + 1):
            if (rid, k) in pages:
                p = pages[(rid, k)]
                out.append((rid, k, p["url"], 200, p["body"], None))
                continue
            hard = [r for r in calls if r["request_id"] == rid and r["method"] == "GET"
                    and r["status"] is not None and 400 <= r["status"] <= 499
                    and r["status"] not in (401, 429) and r["url"]
                    and re.search(rf"[?&]page={k}(&|$)", r["url"])]
            if hard:
                f = min(hard, key=order_key)
                out.append((rid, k, f["url"], f["status"], f["body"], f"http_{f['status']}"))
            else:
                out.append((rid, k, None, None, None, "no_response"))
            break
    return out


def manifest(requests, calls):
    hs = heads(calls)
    pages = declared_pages(calls)
    out = {}
    for rid in {r["request_id"] for r in requests}:
        h = hs.get(rid, {})
        tp = total_pages(h)
        got = [pages[(rid, k)] for k in range(1, (tp or 0) + 1) if (rid, k) in pages]
        recs = sum(len(transactions(p["body"]) or []) for p in got)
        rid_, tr, pl = None, None, None
        if "handle" in h:
            ok, v = parse(h["handle"]["body"])
            rep = get(v, "report_id")
            rid_ = rep[0] if rep and isinstance(rep[0], str) and not isinstance(rep[0], Raw) else None
            md = get(v, "metadata")
            tr = int_of(get(md[0], "total_records")) if md else None
            pl = int_of(get(md[0], "page_limit")) if md else None
        complete = h.get("start_status") == 204 or (
            "handle" in h and tp is not None and len(got) == tp and recs == tr)
        out[rid] = (rid_, tr, pl, tp, len(got), recs, bool(complete))
    return out


def flatten_indexed(item):
    """name -> (text, kind) by the indexed rules, last leaf wins."""
    out = {}

    def walk(x, name):
        if is_obj(x):
            for k, v in x[1]:
                walk(v, name + k + "_")
        elif isinstance(x, list):
            for i, v in enumerate(x):
                walk(v, name + str(i) + "_")
        else:
            if x is None:
                out[name[:-1]] = (None, "null")
            elif x is True or x is False:
                out[name[:-1]] = ("true" if x else "false", "boolean")
            elif isinstance(x, Raw):
                out[name[:-1]] = (str(x), "number")
            else:
                out[name[:-1]] = (x, "string")

    walk(item, "")
    return out


def link_next(link, url):
    if link is None:
        return None
    base = re.match(r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", url)
    for m in re.finditer(r"<([^>]*)>([^<]*)", link):
        target, params = m.group(1), m.group(2)
        rel = re.search(r"(?i)(?:^|;)\s*rel\s*=\s*(\"[^\"]*\"|[^;,]*)", params)
        if not rel:
            continue
        words = rel.group(1).replace('"', "").strip().lower().split()
        if "next" in words:
            if target.startswith("/") and base:
                target = base.group(1) + target
            return target
    return None


def link_responses(link_calls):
    best = {}
    for r in link_calls:
        if r["status"] is None:
            continue
        key = (r["called_at"], r["call_id"])
        if r["url"] not in best or key < best[r["url"]][0]:
            best[r["url"]] = (key, r)
    return {u: r for u, (_, r) in best.items()}


def link_chains(origins, link_calls):
    resp = link_responses(link_calls)
    out = []
    for o in origins:
        url, hop, seen = o["url"], 0, []
        while True:
            seen.append(url)
            r = resp.get(url)
            if r is None:
                out.append((o["origin_id"], hop, url, None, None, "no_response", "no_response"))
                break
            if not 200 <= r["status"] <= 299:
                out.append((o["origin_id"], hop, url, r["status"], r["body"],
                            f"http_{r['status']}", "http_error"))
                break
            nxt = link_next(r["link"], url)
            ending = "end" if nxt is None else ("cycle" if nxt in seen else None)
            out.append((o["origin_id"], hop, url, r["status"], r["body"], None, ending))
            if ending:
                break
            url, hop = nxt, hop + 1
    return out


def page_chains(calls):
    """(request, step) -> (url, found, current_page) by walking _links.next from the handle."""
    hs = heads(calls)
    pages = {}
    for r in sorted(calls, key=order_key):
        if r["method"] != "GET" or r["status"] != 200 or r["body"] is None:
            continue
        ok, v = parse(r["body"])
        if not ok or not is_obj(v) or (r["request_id"], r["url"]) in pages:
            continue
        md = get(v, "metadata")
        cp = int_of(get(md[0], "current_page")) if md and is_obj(md[0]) else None
        links = get(v, "_links")
        nxt = get(links[0], "next") if links and is_obj(links[0]) else None
        href = get(nxt[0], "href") if nxt and is_obj(nxt[0]) else None
        href = href[0] if href and isinstance(href[0], str) and not isinstance(href[0], Raw) else None
        pages[(r["request_id"], r["url"])] = (cp if cp is not None and -2**31 <= cp < 2**31 else None, href)
    out = {}
    for rid, h in hs.items():
        if "handle" not in h:
            continue
        ok, v = parse(h["handle"]["body"])
        links = get(v, "_links") if ok else None
        nxt = get(links[0], "next") if links and is_obj(links[0]) else None
        href = get(nxt[0], "href") if nxt and is_obj(nxt[0]) else None
        url = href[0] if href and isinstance(href[0], str) and not isinstance(href[0], Raw) else None
        step, seen = 1, set()
        while url is not None:
            seen.add(url)
            page = pages.get((rid, url))
            if page is None:
                out[(rid, step)] = (url, False, None)
                break
            out[(rid, step)] = (url, True, page[0])
            if page[1] is None or page[1] in seen:
                break
            url, step = page[1], step + 1
    return out
