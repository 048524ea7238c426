"""The stream ingest equals the batch ingest in landing order, across restarts and replays."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

import golden
from stationlake.plans import ingest, stations
from stationlake.sources import store
from stationlake.streaming import ingest as streaming
from support import spark_rows

UTC = dt.timezone.utc


def _land(folder: str, polls, feats, names) -> None:
    """Write each named poll as one JSON line, its file time set to the poll's landing time."""
    os.makedirs(folder, exist_ok=True)
    by_poll = {}
    for name, pos, coords, props in feats:
        by_poll.setdefault(name, []).append({"feature_pos": pos, "coordinates": coords, "properties": props})
    for name, feed, fetched, landed, status, size, complete in polls:
        if name not in names:
            continue
        doc = {
            "poll_name": name,
            "feed": feed,
            "fetched_at": fetched.isoformat(),
            "landed_at": landed.isoformat(),
            "http_status": status,
            "size_bytes": size,
            "complete": complete,
            "features": sorted(by_poll.get(name, []), key=lambda f: f["feature_pos"]),
        }
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(json.dumps(doc) + "\n")
        os.utime(path, (landed.timestamp(), landed.timestamp()))


def _late_landing_feed():
    """The golden feed with the 15:20 poll landing after the 15:35 one (made-up delay)."""
    polls, feats = golden.feed_rows()
    out = []
    for p in polls:
        name, feed, fetched, landed, *rest = p
        if name == golden.poll_name("2024-01-10 15:20:00"):
            landed = fetched + dt.timedelta(minutes=40)
        out.append((name, feed, fetched, landed, *rest))
    return out, feats


def _base(spark, tmp_path, polls, feats):
    base = str(tmp_path)
    golden.write_feed(spark, f"{base}/feed", polls, feats)
    store.reset_store(spark, f"{base}/store")
    stations.load_into(spark, f"{base}/feed", f"{base}/store")
    return base


def _landing_order_ingest(spark, base):
    # The batch plan with arrival ordered by landing time, on a second copy of the store.
    from stationlake.sources import feed

    s = store.read_store(spark, f"{base}/store", ["fecha", "momentos", "estacion"])
    plan = ingest.plan_ingest(
        feed.read_polls(spark, f"{base}/feed"),
        feed.read_features(spark, f"{base}/feed"),
        s["fecha"],
        s["momentos"],
        s["estacion"],
        {"vientos": 0, "humedad": 0, "temperatura": 0},
        arrival="landed_at",
        materialize=False,
    )
    return sorted(spark_rows(plan.readings))


@pytest.mark.parametrize("files_per_trigger", [1, 2])
def test_stream_equals_batch_in_landing_order(spark, tmp_path, files_per_trigger):
    polls, feats = _late_landing_feed()
    base = _base(spark, tmp_path, polls, feats)
    want = _landing_order_ingest(spark, base)
    reading_polls = [p[0] for p in polls if p[1] == "lecturas"]
    _land(f"{base}/landing", polls, feats, set(reading_polls))
    q = streaming.start(
        spark, f"{base}/landing", f"{base}/store", f"{base}/ckpt", batch_prefix="s",
        max_files_per_trigger=files_per_trigger,
    )
    q.awaitTermination()
    q.stop()
    got = sorted(spark_rows(streaming.read_stream_readings(spark, f"{base}/store", "s")))
    assert got == want
    # The late-landing poll's readings arrive after the 15:35 poll's: its slot is numbered later.
    slots = spark_rows(store.read_table(spark, f"{base}/store", "momentos").orderBy("id_momento"))
    assert [s[3] for s in slots][:3] == ["15:00:00", "14:45:00", "15:15:00"]


def test_restart_and_replay_add_nothing(spark, tmp_path):
    polls, feats = _late_landing_feed()
    base = _base(spark, tmp_path, polls, feats)
    want = _landing_order_ingest(spark, base)
    reading = sorted((p[3], p[0]) for p in polls if p[1] == "lecturas")
    first, second = {n for _, n in reading[:2]}, {n for _, n in reading[2:]}
    _land(f"{base}/landing", polls, feats, first)
    q = streaming.start(spark, f"{base}/landing", f"{base}/store", f"{base}/ckpt", batch_prefix="s",
                        max_files_per_trigger=1)
    q.awaitTermination()
    q.stop()
    # Forget the last commit so the restart replays that micro-batch, as after a crash.
    commits = os.path.join(f"{base}/ckpt", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    _land(f"{base}/landing", polls, feats, second)
    q = streaming.start(spark, f"{base}/landing", f"{base}/store", f"{base}/ckpt", batch_prefix="s",
                        max_files_per_trigger=1)
    q.awaitTermination()
    q.stop()
    got = sorted(spark_rows(streaming.read_stream_readings(spark, f"{base}/store", "s")))
    assert got == want
    assert store.read_table(spark, f"{base}/store", "vientos").count() == len(want)


def test_current_conditions_refresh_matches_batch(spark, tmp_path):
    from stationlake.plans import queries

    polls, feats = golden.feed_rows()
    base = _base(spark, tmp_path, polls, feats)
    _land(f"{base}/landing", polls, feats, {p[0] for p in polls if p[1] == "lecturas"})
    cc = streaming.CurrentConditions(f"{base}/store", f"{base}/current")
    q = streaming.start(spark, f"{base}/landing", f"{base}/store", f"{base}/ckpt", batch_prefix="s",
                        max_files_per_trigger=2, after_batch=cc.after_batch)
    q.awaitTermination()
    q.stop()
    got = spark_rows(cc.answer(spark))
    assert got == spark_rows(queries.current_conditions(spark, f"{base}/store"))
    assert [r[1] for r in got] == ["Arenal", "Bosque", "Cerro Alto", "Duna", "Estero"]
