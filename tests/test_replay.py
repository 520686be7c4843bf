"""The change-feed replay against a one-command-at-a-time model."""

from __future__ import annotations

from helpers import rows_of, same_rows
import sequential_model
from tillbook.plans import runs


def test_versions_follow_the_model(spark, tables_dir):
    m = sequential_model.replay(tables_dir)
    same_rows(rows_of(runs.order_versions(spark, tables_dir)), m["versions"])


def test_last_version_is_the_final_row(spark, tables_dir):
    versions = rows_of(runs.order_versions(spark, tables_dir))
    final = {r[0]: r for r in rows_of(runs.replay_final_orders(spark, tables_dir))}
    last = {}
    for r in versions:
        if r[0] not in last or r[1] > last[r[0]][1]:
            last[r[0]] = r
    assert last
    for oid, r in last.items():
        assert (oid, *r[3:]) == final[oid]


def test_outcome_counts_cover_every_command(spark, tables_dir):
    m = sequential_model.replay(tables_dir)
    counts = {}
    for seq, _, outcome, _, _, audited in m["outcomes"]:
        key = (m["kinds"][seq], outcome)
        n, a = counts.get(key, (0, 0))
        counts[key] = (n + 1, a + int(audited))
    want = [(k[0], k[1], n, a) for k, (n, a) in counts.items()]
    same_rows(rows_of(runs.command_outcome_counts(spark, tables_dir)), want)


def test_cut_replays_only_the_commands_up_to_it(spark, tables_dir):
    import datetime as dt

    cmds = sequential_model._rows(tables_dir, "order_commands")
    cut = max((c["seq"] for c in cmds if c["ts"] < dt.datetime(2025, 1, 8)), default=None)
    m = sequential_model.replay(tables_dir, max_seq=cut if cut is not None else -1)
    same_rows(rows_of(runs.orders_as_of_cut(spark, tables_dir)), m["final_orders"])
