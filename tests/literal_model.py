"""A slow, literal model of the nightly load, written row by row in plain Python.

It follows the warehouse rules one run day at a time, exactly as stated, with
no Spark and no cleverness, so the one-pass Spark jobs can be checked against
it on small tables.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

OPEN = dt.datetime(5999, 12, 1)
DAY = dt.timedelta(days=1)


def rows(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def tag_date(file_name):
    m = re.search(r"_([0-9]{8})\.[A-Za-z0-9]+$", file_name or "")
    if not m:
        return None
    try:
        return dt.datetime.strptime(m.group(1), "%d%m%Y").date()
    except ValueError:
        return None


def parse_ts(s):
    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def parse_amt(s):
    if s is None or not re.fullmatch(r"[0-9]+(,[0-9]{1,2})?", s):
        return None
    if int(s.split(",")[0]) >= 10**16:  # more than the amount's type holds
        return None
    return Decimal(s.replace(",", ".")).quantize(Decimal("0.01"))


def nf(x):
    """Sort key putting nulls first."""
    return (x is not None, x if x is not None else 0)


def ingest(txn):
    valid, bad = [], []
    for r in txn:
        ts, amt = parse_ts(r["transaction_date"]), parse_amt(r["amount"])
        if ts is None:
            bad.append((r["trans_id"], r["transaction_date"], r["amount"], r["file_name"], "bad_date"))
        elif amt is None:
            bad.append((r["trans_id"], r["transaction_date"], r["amount"], r["file_name"], "bad_amount"))
        else:
            valid.append(dict(trans_id=r["trans_id"], trans_date=ts, amt=amt, card_num=r["card_num"],
                              oper_type=r["oper_type"], oper_result=r["oper_result"],
                              terminal=r["terminal"], batch_date=tag_date(r["file_name"])))
    return valid, bad


def change_ts(r):
    return r["update_dt"] if r["update_dt"] is not None else r["create_dt"]


def source_history(snap, key_src, key, attrs, rename=None, through=None):
    """Nightly runs over the dump days; returns {key: [version dicts]} and extracts."""
    rename = rename or {}
    days = sorted({r["snapshot_dt"] for r in snap})
    by_day = defaultdict(list)
    for r in snap:
        by_day[r["snapshot_dt"]].append(r)
    hist: dict = {}
    wm = None
    extracts = []
    for d in days:
        if through is not None and d > through:
            break
        todays = by_day[d]
        taken = [r for r in todays if change_ts(r) is not None and (wm is None or change_ts(r) > wm)]
        for r in taken:
            extracts.append((d, r))
            c = change_ts(r)
            k = r[key_src]
            vs = hist.setdefault(k, [])
            open_v = [v for v in vs if v["effective_to"] == OPEN]
            if open_v and open_v[0]["effective_from"] >= c:
                continue
            if open_v:
                open_v[0]["effective_to"] = c - DAY
            vs.append(dict({a: r[rename.get(a, a)] for a in attrs}, effective_from=c,
                           effective_to=OPEN, deleted_flg=0, opened=d))
        if taken:
            top = max(change_ts(r) for r in taken)
            wm = top if wm is None else max(wm, top)
        present = {r[key_src] for r in todays}
        start = dt.datetime.combine(d, dt.time())
        for k, vs in hist.items():
            open_v = [v for v in vs if v["effective_to"] == OPEN]
            if open_v and open_v[0]["deleted_flg"] == 0 and k not in present:
                open_v[0]["effective_to"] = start - DAY
                vs.append(dict({a: open_v[0][a] for a in attrs}, effective_from=start,
                               effective_to=OPEN, deleted_flg=1, opened=d))
    return hist, extracts


def terminal_history(feed, tracked=False, through=None):
    attrs = ["terminal_type", "terminal_city", "terminal_address"]
    by_day = defaultdict(dict)
    for r in feed:
        d = tag_date(r["file_name"])
        cur = by_day[d].get(r["terminal_id"])
        cand = tuple(r[a] for a in attrs)
        if cur is None or tuple(map(nf, cand)) < tuple(map(nf, cur)):
            by_day[d][r["terminal_id"]] = cand
    hist: dict = {}
    for d in sorted(by_day):
        if through is not None and d > through:
            break
        start = dt.datetime.combine(d, dt.time())
        listed = by_day[d]
        for k, vals in listed.items():
            vs = hist.get(k)
            if vs is None:
                hist[k] = [dict(zip(attrs, vals), effective_from=start + DAY, effective_to=OPEN,
                                deleted_flg=0, opened=d)]
            elif tracked:
                open_v = [v for v in vs if v["effective_to"] == OPEN][0]
                if open_v["deleted_flg"] == 1 or tuple(open_v[a] for a in attrs) != vals:
                    open_v["effective_to"] = start
                    vs.append(dict(zip(attrs, vals), effective_from=start + DAY, effective_to=OPEN,
                                   deleted_flg=0, opened=d))
        for k, vs in hist.items():
            open_v = [v for v in vs if v["effective_to"] == OPEN]
            if open_v and open_v[0]["deleted_flg"] == 0 and k not in listed:
                open_v[0]["effective_to"] = start - DAY
                vs.append(dict({a: open_v[0][a] for a in attrs}, effective_from=start,
                               effective_to=OPEN, deleted_flg=1, opened=d))
    return hist


def blacklist_increment(feed):
    by_day = defaultdict(list)
    for r in feed:
        by_day[tag_date(r["file_name"])].append(r)
    wm, out = None, []
    for d in sorted(by_day):
        taken = [r for r in by_day[d] if wm is None or r["entry_dt"] > wm]
        out += [(d, r["entry_dt"], r["passport_num"]) for r in taken]
        if taken:
            top = max(r["entry_dt"] for r in taken)
            wm = top if wm is None else max(wm, top)
    return out


def in_effect(vs, t):
    if not vs:
        return None
    before = [v for v in vs if v["effective_from"] <= t]
    if before:
        return max(before, key=lambda v: (v["effective_from"], v["deleted_flg"]))
    return min(vs, key=lambda v: (v["effective_from"], -v["deleted_flg"]))


class Model:
    def __init__(self, root: str):
        self.root = root
        self.txn = rows(root, "txn_feed")
        self.valid, self.bad = ingest(self.txn)
        self.card_snap = rows(root, "card_snap")
        self.account_snap = rows(root, "account_snap")
        self.client_snap = rows(root, "client_snap")
        self.terminal_feed = rows(root, "terminal_feed")
        self.blacklist_feed = rows(root, "blacklist_feed")

    def histories(self, through):
        cards, _ = source_history(self.card_snap, "card_num", "card_num", ["card_num", "account_num"],
                                  {"account_num": "account"}, through)
        accounts, _ = source_history(self.account_snap, "account", "account_num",
                                     ["account_num", "valid_to", "client"], {"account_num": "account"},
                                     through)
        client_attrs = ["client_id", "last_name", "first_name", "patronymic", "date_of_birth",
                        "passport_num", "passport_valid_to", "phone"]
        clients, _ = source_history(self.client_snap, "client_id", "client_id", client_attrs, None,
                                    through)
        terminals = terminal_history(self.terminal_feed, False, through)
        return cards, accounts, clients, terminals

    def enrich(self, day):
        cards, accounts, clients, terminals = self.histories(day)
        by_trim = defaultdict(list)
        for k, vs in cards.items():
            by_trim[k.rstrip(" ")].extend(vs)
        listed = {p for d, e, p in blacklist_increment(self.blacklist_feed) if d <= day}
        out = []
        for r in self.valid:
            if r["batch_date"] > day:
                continue
            t = r["trans_date"]
            cv = in_effect(by_trim.get(r["card_num"], []), t) if r["card_num"] is not None else None
            av = in_effect(accounts.get(cv["account_num"], []), t) if cv else None
            clv = in_effect(clients.get(av["client"], []), t) if av else None
            tv = in_effect(terminals.get(r["terminal"], []), t) if r["terminal"] is not None else None
            passport = clv["passport_num"] if clv else None
            out.append(dict(r, terminal_city=tv["terminal_city"] if tv else None,
                            account_valid_to=av["valid_to"] if av else None,
                            client_id=clv["client_id"] if clv else None,
                            last_name=clv["last_name"] if clv else None,
                            first_name=clv["first_name"] if clv else None,
                            patronymic=clv["patronymic"] if clv else None,
                            passport_num=passport,
                            passport_valid_to=clv["passport_valid_to"] if clv else None,
                            phone=clv["phone"] if clv else None,
                            blacklisted=passport in listed))
        return out

    @staticmethod
    def sequence(rows_):
        groups = defaultdict(list)
        for r in rows_:
            r.update(next_trans_date=None, next_city=None, prev_trans_date=None, prev_amt=None,
                     prev_result=None, prev2_trans_date=None, prev2_amt=None, prev2_result=None)
            if r["card_num"] is not None:
                groups[r["card_num"]].append(r)
        for g in groups.values():
            g.sort(key=lambda r: tuple(nf(r[c]) for c in
                                       ("trans_date", "trans_id", "amt", "terminal", "oper_result")))
            for i, r in enumerate(g):
                if i + 1 < len(g):
                    r["next_trans_date"], r["next_city"] = g[i + 1]["trans_date"], g[i + 1]["terminal_city"]
                if i >= 1:
                    p = g[i - 1]
                    r["prev_trans_date"], r["prev_amt"], r["prev_result"] = p["trans_date"], p["amt"], p["oper_result"]
                if i >= 2:
                    p = g[i - 2]
                    r["prev2_trans_date"], r["prev2_amt"], r["prev2_result"] = p["trans_date"], p["amt"], p["oper_result"]
        return rows_

    @staticmethod
    def label(r, day):
        bts = dt.datetime.combine(day, dt.time())
        if (r["terminal_city"] is not None and r["next_city"] is not None
                and r["terminal_city"] != r["next_city"]
                and r["next_trans_date"] - r["trans_date"] < dt.timedelta(hours=1)):
            return "different cities"
        if r["blacklisted"] or (r["passport_valid_to"] is not None and r["passport_valid_to"] < bts):
            return "invalid passport"
        if r["account_valid_to"] is not None and r["account_valid_to"] < bts:
            return "invalid account"
        if (r["oper_result"] == "SUCCESS" and r["prev_result"] == "REJECT"
                and r["prev2_result"] == "REJECT" and r["prev2_amt"] is not None
                and r["prev_amt"] is not None and r["prev2_amt"] > r["prev_amt"] > r["amt"]
                and r["trans_date"] - r["prev2_trans_date"] < dt.timedelta(minutes=20)):
            return "selection amount"
        return None

    def report(self, day):
        seq = self.sequence(self.enrich(day))
        bts = dt.datetime.combine(day, dt.time())
        out = []
        for r in seq:
            if r["trans_date"] < bts:
                continue
            et = self.label(r, day)
            if et is None:
                continue
            fio = " ".join(x if x is not None else "" for x in (r["last_name"], r["first_name"], r["patronymic"]))
            out.append((r["trans_date"], r["passport_num"], fio, r["phone"], et))
        return out


def flatten(hist, key_name):
    out = []
    for k, vs in hist.items():
        for v in vs:
            out.append(dict({kk: vv for kk, vv in v.items() if kk != "opened"}, **{key_name: k}))
    return out
