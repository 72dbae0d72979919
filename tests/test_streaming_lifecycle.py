import os
import tempfile
import time


from bazaar.operators import lifecycle as L
from bazaar.plans import lifecycle as jobs
from bazaar.session import fresh_dir
from bazaar.sources.tables import read_table
from bazaar.streaming import lifecycle as LS


def _split_into_files(events, folder, parts):
    """Write the events as ``parts`` files in seq order, each newer than the last."""
    rows = events.orderBy("seq").collect()
    size = (len(rows) + parts - 1) // parts
    spark = events.sparkSession
    for i in range(parts):
        chunk = rows[i * size : (i + 1) * size]
        if not chunk:
            continue
        path = os.path.join(folder, f"part-{i:03d}")
        spark.createDataFrame(chunk, events.schema).coalesce(1).write.parquet(path)
        stamp = time.time() - 1000 + i
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (stamp, stamp))
    return [os.path.join(folder, f"part-{i:03d}") for i in range(parts)]


def _expected(spark, root, delay):
    events = read_table(spark, root, "lifecycle_events")
    late = jobs.late_events(events, delay).select("seq")
    kept = events.join(late, "seq", "left_anti")
    return L.outcomes_only(L.replay(kept, read_table(spark, root, "escrows")))


def test_stream_equals_batch_replay_across_batches_and_restart(spark, odd_root):
    delay = 3600 * 5
    events = read_table(spark, odd_root, "lifecycle_events")
    scratch = tempfile.mkdtemp(prefix="lifecycle-stream-")
    source = os.path.join(scratch, "events")
    os.makedirs(source)
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    paths = _split_into_files(events, staged, 4)
    batches = LS.LifecycleBatches(read_table(spark, odd_root, "escrows"), out, delay_seconds=delay)
    # First run sees two files, one micro-batch each; the restart sees the rest.
    for p in paths[:2]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    LS.run_lifecycle_stream(spark, source + "/*", batches, checkpoint, max_files_per_trigger=1)
    first = LS.outcomes(spark, out).count()
    for p in paths[2:]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    LS.run_lifecycle_stream(spark, source + "/*", batches, checkpoint, max_files_per_trigger=1)
    got = LS.outcomes(spark, out)
    want = _expected(spark, odd_root, delay)
    assert 0 < first < got.count()
    assert got.count() == got.select("seq").distinct().count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    late = jobs.late_events(events, delay).count()
    assert late > 0
    counts = {r["state"]: r["escrows"] for r in LS.VersionedStore(spark, out).latest("state_counts").collect()}
    assert sum(counts.values()) == read_table(spark, odd_root, "escrows").count()
    assert set(counts) == {"CREATED", "PAID", "DELIVERED", "CLOSED"}
    final = LS.latest_state(spark, out, read_table(spark, odd_root, "escrows"))
    by_state = {r["state"]: r["count"] for r in final.groupBy("state").count().collect()}
    assert counts == {s: by_state.get(s, 0) for s in counts}
    want_final = L.apply_to_escrows(
        read_table(spark, odd_root, "escrows"),
        L.final_states(L.replay(read_table(spark, odd_root, "lifecycle_events").join(
            jobs.late_events(events, delay).select("seq"), "seq", "left_anti"), read_table(spark, odd_root, "escrows"))),
    )
    got_states = sorted((r["order_id"], r["state"], r["courier"]) for r in final.collect())
    assert got_states == sorted((r["order_id"], r["state"], r["courier"]) for r in want_final.collect())


def test_a_batch_repeated_after_its_last_step_changes_nothing(spark, odd_root):
    out = fresh_dir(spark, "lifecycle-batches")
    batches = LS.LifecycleBatches(read_table(spark, odd_root, "escrows"), out)
    events = read_table(spark, odd_root, "lifecycle_events")
    rows = lambda: sorted(map(tuple, LS.outcomes(spark, out).collect()), key=repr)
    batches(events, 0)
    first, states = rows(), batches.states(spark).read("escrows").collect()
    batches(events, 0)
    assert rows() == first and any(row[-1] is None for row in first)
    assert sorted(batches.states(spark).read("escrows").collect(), key=repr) == sorted(states, key=repr)
