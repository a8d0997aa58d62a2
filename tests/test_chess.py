"""Chess shredding and leaderboards checked against plain-Python versions over the same files."""

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from landline.plans import chess


def _landing(folder):
    return duckdb.sql(
        f"SELECT feed, file_name, modified_at, body FROM read_parquet('{folder}/chess_landing.parquet')"
    ).fetchall()


def _elements(folder, feed):
    out = []
    for f, name, modified, body in _landing(folder):
        if f != feed:
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if isinstance(doc, list):
            out += [(modified, i, e) for i, e in enumerate(doc)]
    return out


def _whole(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(Decimal(repr(v)).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        return int(v)
    return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":")) if isinstance(v, (dict, list)) else str(v).lower() if isinstance(v, bool) else str(v)


def _joined(v):
    if isinstance(v, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        try:
            return dt.date.fromisoformat(v)
        except ValueError:
            return None
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return dt.date(1970, 1, 1) + dt.timedelta(days=int(v // 86400))
    return None


def py_info(folder):
    rows = []
    for _, _, e in _elements(folder, "info"):
        g = e.get if isinstance(e, dict) else (lambda k: None)
        rows.append((_text(g("username")), _whole(g("followers")), _text(g("country")), _joined(g("joined")),
                     _text(g("location")), _text(g("name")), _whole(g("player_id")), _text(g("status")),
                     _text(g("title")), _whole(g("primary_key"))))
    return rows


def _records(v):
    if isinstance(v, dict):
        return [v]
    if isinstance(v, list) and v:
        return v
    return [None]


def _get(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def py_stats(folder):
    keys = defaultdict(lambda: None)
    for r in py_info(folder):
        if r[0] is not None and r[9] is not None:
            keys[r[0]] = max(keys[r[0]] or r[9], r[9])
    rows = []
    for _, _, e in _elements(folder, "stats"):
        for user, p in e.items():
            modes = [_records(_get(p, f"chess_{m}")) for m in ("blitz", "bullet", "rapid")]
            for b in modes[0]:
                for u in modes[1]:
                    for r in modes[2]:
                        vals = []
                        for rec in (b, u, r):
                            vals += [_whole(_get(rec, "last", "rating")), _whole(_get(rec, "record", "draw")),
                                     _whole(_get(rec, "record", "loss")), _whole(_get(rec, "record", "win"))]
                        rows.append((*vals, _whole(_get(p, "fide")), keys[user], user))
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shredded_tables_match_python(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert Counter(tuple(r) for r in chess.chess_shred_info_job(spark, folder).collect()) == Counter(py_info(folder))
    assert Counter(tuple(r) for r in chess.chess_shred_stats_job(spark, folder).collect()) == Counter(py_stats(folder))
    want_list = Counter((_text(e.get("username")), e.get("is_live") if isinstance(e.get("is_live"), bool) else None)
                        for _, _, e in _elements(folder, "list"))
    assert Counter(tuple(r) for r in chess.chess_shred_list_job(spark, folder).collect()) == want_list


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_leaderboards_match_python(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    info, stats = py_info(folder), py_stats(folder)
    top = max(s[0] for s in stats if s[0] is not None)
    best = Counter((i[0], top) for s in stats if s[0] == top for i in info if i[0] == s[-1])
    assert Counter(tuple(r) for r in chess.chess_best_by_mode_job(spark, folder).collect()) == best
    pairs = [(i, s) for i in info for s in stats if i[0] is not None and i[0] == s[-1]]
    b = max(s[0] for _, s in pairs if s[0] is not None)
    named = Counter((i[5] if i[5] is not None else i[0], b, s[12]) for i, s in pairs if s[0] == b)
    assert Counter(tuple(r) for r in chess.chess_best_named_job(spark, folder).collect()) == named
    assert chess.chess_titled_count_job(spark, folder).first()[0] == sum(1 for i in info if i[8] is not None)
    ranking = [tuple(r) for r in chess.chess_fide_ranking_job(spark, folder).collect()]
    want = Counter((i[0], i[8], s[12]) for i in info for s in stats
                   if s[12] is not None and i[9] is not None and i[9] == s[13])
    assert Counter(ranking) == want
    assert [r[2] for r in ranking] == sorted((r[2] for r in ranking), reverse=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_live_leaderboard_order_and_rows(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    info, stats = py_info(folder), py_stats(folder)
    live = [e for _, _, e in _elements(folder, "list") if e.get("is_live") is True and isinstance(e.get("username"), str)]
    want = Counter()
    for i in info:
        for s in stats:
            if i[9] is None or i[9] != s[13]:
                continue
            for lv in live:
                if i[0] is not None and lv["username"].lower() == i[0].lower() and any(
                        v is not None for v in (s[0], s[4], s[8])):
                    want[(i[0], s[0], s[4], s[8])] += 1
    got = [tuple(r) for r in chess.chess_live_leaderboard_job(spark, folder).collect()]
    assert Counter(got) == want
    key = [tuple(1e18 if v is None else -v for v in r[1:]) for r in got]
    assert key == sorted(key)


def test_current_profiles_keep_latest_landing(spark, sf001):
    info = {}
    for modified, pos, e in _elements(sf001, "info"):
        u = e.get("username")
        if u is not None and (u not in info or (modified, pos) > info[u][0]):
            info[u] = ((modified, pos), _whole(e.get("followers")))
    got = {r.username: r.followers for r in chess.chess_current_profiles_job(spark, sf001).collect()}
    assert got == {u: v[1] for u, v in info.items()}


def test_leaders_by_mode_hold_every_tie(spark, sf001):
    stats, info = chess.chess_shred_stats_job(spark, sf001), chess.chess_shred_info_job(spark, sf001)
    ratings, profiles = stats.collect(), [r.username for r in info.collect()]
    want = []
    for mode in chess.MODES:
        top = max(r[f"last_{mode}"] for r in ratings if r[f"last_{mode}"] is not None)
        leaders = [r.username for r in ratings if r[f"last_{mode}"] == top]
        want += [(mode, u, top) for u in leaders for p in profiles if p == u]
    assert sorted(map(tuple, chess.leaders_by_mode(stats, info).collect())) == sorted(want)


def test_side_by_side_is_product_of_parts(spark, sf001):
    stats, info, _ = chess._typed(spark, sf001)
    counts = [chess.best_by_mode(stats, info, m).count() for m in chess.MODES]
    assert chess.best_side_by_side(stats, info).count() == counts[0] * counts[1] * counts[2]


def test_feed_ingest_audit(spark, sf001):
    audit = {r.file_name: (r.elements, r.rejected) for r in chess.chess_feed_ingest_job(spark, sf001).collect()}
    for feed, name, _, body in _landing(sf001):
        try:
            doc = json.loads(body)
        except ValueError:
            doc = None
        want = (len(doc), False) if isinstance(doc, list) else (0, True)
        assert audit[name] == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rating_by_status_matches_python(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    info, stats = py_info(folder), py_stats(folder)
    groups = defaultdict(lambda: [[], [], [], 0])
    for s in stats:
        matches = [i for i in info if s[13] is not None and i[9] == s[13]]
        for i in matches or [None]:
            g = groups[i[7] if i else None]
            for k, v in enumerate((s[0], s[4], s[8])):
                if v is not None:
                    g[k].append(v)
            g[3] += 1 if i and i[2] is not None else 0

    def avg(values):
        if not values:
            return None
        return float(Decimal(sum(values)) / Decimal(len(values)))

    want = []
    for status, (b, u, r, n) in groups.items():
        if b or u or r:
            want.append((status, avg(b), avg(u), avg(r), n))
    got = [tuple(r) for r in chess.chess_rating_by_status_job(spark, folder).collect()]
    assert len(got) == len(want)
    by_status = {w[0]: w for w in want}
    for row in got:
        w = by_status[row[0]]
        assert row[4] == w[4]
        for a, b in zip(row[1:4], w[1:4]):
            assert (a is None and b is None) or abs(a - b) <= 0.005 + 1e-9
    key = [tuple(1e18 if v is None else -v for v in (r[4], r[1], r[2], r[3])) for r in got]
    assert key == sorted(key) or len(got) < 2


def test_live_leaderboard_null_order_option(spark):
    # Made-up players for the test.
    info = spark.createDataFrame([("a", 1), ("b", 2)], "username string, primary_key bigint")
    stats = spark.createDataFrame([(1, None, 5, 5), (2, 1000, None, None)],
                                  "primary_key bigint, last_blitz bigint, last_bullet bigint, last_rapid bigint")
    live = spark.createDataFrame([("A", True), ("b", True)], "username string, is_live boolean")
    assert [r.username for r in chess.live_leaderboard(stats, info, live).collect()] == ["b", "a"]
    assert [r.username for r in chess.live_leaderboard(stats, info, live, nulls_last=False).collect()] == ["a", "b"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recent_activity_matches_python(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    players, records = defaultdict(set), Counter()
    for _, _, e in _elements(folder, "stats"):
        for user, p in e.items():
            for m in ("blitz", "bullet", "rapid"):
                for rec in _records(_get(p, f"chess_{m}")):
                    d = _joined(_get(rec, "last", "date"))
                    if d is not None:
                        players[(m, d.year, d.month)].add(user)
                        records[(m, d.year, d.month)] += 1
    want = {k: (len(v), records[k]) for k, v in players.items()}
    got = {(r.mode, r.year, r.month): (r.players, r.records) for r in chess.chess_recent_activity_job(spark, folder).collect()}
    assert got == want
