"""A plain one-command-at-a-time model of the change-feed replay, for tests.

It walks the deduplicated commands in seq order and keeps the order rows in a
dict, exactly as the rules read: an order is closed while its status is
'billed'.  It shares no code with the Spark implementation.
"""

from __future__ import annotations

from decimal import Decimal

import pyarrow.parquet as pq

COLS = ["waiter", "order_date", "discount", "status"]
PREFIX = "Attempt to change closed order "


def _rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def field(text):
    if text is None:
        return ""
    if text == "" or any(ch in text for ch in ' \t\n\r\x0b\x0c,()"\\'):
        return '"' + text.replace("\\", "\\\\").replace('"', '""') + '"'
    return text


def ts_text(v):
    if v is None:
        return None
    s = v.strftime("%Y-%m-%d %H:%M:%S")
    if v.microsecond:
        s += "." + f"{v.microsecond:06d}".rstrip("0")
    return s


def row_text(order_id, row):
    parts = [
        field(None if order_id is None else str(order_id)),
        field(None if row["waiter"] is None else str(row["waiter"])),
        field(ts_text(row["order_date"])),
        field(None if row["discount"] is None else str(row["discount"])),
        field(row["status"]),
    ]
    return "(" + ",".join(parts) + ")"


def replay(folder, commands=None, max_seq=None):
    names = ["pos_orders", "bills", "frauds", "employees", "discounts", "meals", "orders_details"]
    tables = {n: _rows(folder, n) for n in names}
    return replay_rows(tables, commands if commands is not None else _rows(folder, "order_commands"), max_seq)


def replay_rows(tables, commands, max_seq=None):
    """The replay over tables given as lists of row dicts."""
    orders = {r["order_id"]: {c: r[c] for c in COLS} for r in tables["pos_orders"]}
    bills = tables["bills"]
    has_bill = {b["order_id"] for b in bills if b["order_id"] is not None}
    next_bill = max([b["bill_id"] for b in bills], default=0)
    next_fraud = max([f["fraud_id"] for f in tables["frauds"]], default=0)
    emp = {e["employee_id"] for e in tables["employees"]}
    rates = {d["discount_id"]: d["discount_sum"] for d in tables["discounts"]}
    cost = {m["meal_id"]: m["meal_cost"] for m in tables["meals"]}
    lines = {}
    for ln in tables["orders_details"]:
        lines.setdefault(ln["order_id"], []).append(ln)
    cmds = {}
    for c in commands:
        cmds.setdefault(c["seq"], c)

    def price(oid, discount):
        if discount is None or discount not in rates or rates[discount] is None:
            return None
        r = rates[discount]
        total = None
        for ln in lines.get(oid, []):
            if ln["meal_id"] not in cost:
                continue
            c, q = cost[ln["meal_id"]], ln["qty"]
            if c is None or q is None:
                continue
            term = c * q - c * q * r
            total = term if total is None else total + term
        return total

    outcomes, new_bills, audits, versions = [], [], [], []
    vcount = {}
    for seq in sorted(cmds):
        if max_seq is not None and seq > max_seq:
            break
        c = cmds[seq]
        oid, kind = c["order_id"], c["kind"]
        named = set(c["set_cols"] or [])
        res = {"seq": seq, "order_id": oid, "outcome": None, "bill_id": None, "paid_amount": None, "audited": False}
        if kind == "update":
            if oid is None or oid not in orders:
                res["outcome"] = "no_match"
            elif orders[oid]["status"] == "billed":
                res["outcome"] = "blocked"
                res["audited"] = True
                prop = {k: (c[k] if k in named else orders[oid][k]) for k in COLS}
                next_fraud += 1
                audits.append((next_fraud, seq, c["actor"], c["ts"], PREFIX + row_text(oid, prop)))
            elif ("waiter" in named and (c["waiter"] is None or c["waiter"] not in emp)) or (
                "discount" in named and c["discount"] is not None and c["discount"] not in rates
            ):
                res["outcome"] = "invalid"
            else:
                for k in named:
                    if k in COLS:
                        orders[oid][k] = c[k]
                res["outcome"] = "applied"
                vcount[oid] = vcount.get(oid, 0) + 1
                versions.append((oid, vcount[oid], seq, *[orders[oid][k] for k in COLS]))
        elif kind == "bill":
            if oid is None:
                next_bill += 1
                res.update(outcome="billed", bill_id=next_bill)
                new_bills.append((next_bill, None, None, c["ts"]))
            elif oid not in orders:
                res["outcome"] = "unknown"
            elif oid in has_bill:
                res["outcome"] = "duplicate"
            else:
                amount = price(oid, orders[oid]["discount"])
                next_bill += 1
                res.update(outcome="billed", bill_id=next_bill, paid_amount=amount)
                new_bills.append((next_bill, oid, amount, c["ts"]))
                has_bill.add(oid)
                if orders[oid]["status"] == "billed":
                    res["audited"] = True
                    prop = dict(orders[oid])
                    prop["status"] = "billed"
                    next_fraud += 1
                    audits.append((next_fraud, seq, c["actor"], c["ts"], PREFIX + row_text(oid, prop)))
                orders[oid]["status"] = "billed"
                vcount[oid] = vcount.get(oid, 0) + 1
                versions.append((oid, vcount[oid], seq, *[orders[oid][k] for k in COLS]))
        else:
            res["outcome"] = "ignored"
        outcomes.append(res)
    final = [(oid, *[r[k] for k in COLS]) for oid, r in orders.items()]
    return {
        "outcomes": [
            (o["seq"], o["order_id"], o["outcome"], o["bill_id"], o["paid_amount"], o["audited"]) for o in outcomes
        ],
        "final_orders": final,
        "new_bills": new_bills,
        "audit_log": audits,
        "versions": versions,
        "kinds": {s: cmds[s]["kind"] for s in cmds},
    }


def as_decimal(v):
    return None if v is None else Decimal(v)
