"""Files are taken in once, whenever the run stops.  All events here are made up for the test."""

import hashlib
import os
import tempfile

import pytest

from adstar.streaming import intake

BODIES = {
    "2025-01-01/a b.json": '[{"id": "1", "event": "click"}, {"id": 2}]',
    "2025-01-01/copy+1.json": '[{"id": "1", "event": "click"}, {"id": 2}]',
    "2025-01-02/none.json": "[]",
    "empty.json": "",
    "cut.json": '[{"id": "3"',
    "scalars.json": "[1, 2]",
}
EVENTS = {"2025-01-01/a b.json": 2, "2025-01-01/copy+1.json": 2}


@pytest.fixture
def folders():
    root = tempfile.mkdtemp(prefix="adstar-intake-")
    for name, body in BODIES.items():
        path = f"{root}/landing/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as file:
            file.write(body)
    return f"{root}/landing", f"{root}/store"


def check(spark, landing, store):
    bad = {"empty.json", "cut.json", "scalars.json"}
    expected = sorted(
        (name, "quarantine" if name in bad else "archive", EVENTS.get(name, 0), len(body), hashlib.sha256(body.encode()).hexdigest())
        for name, body in BODIES.items()
    )
    assert sorted(map(tuple, intake.files_taken(spark, store).collect())) == expected
    assert [f for _, _, files in os.walk(landing) for f in files if not f.startswith(".")] == []
    assert sorted((r.file_name, r.id) for r in intake.raw_events(spark, store).collect()) == sorted((n, i) for n in EVENTS for i in "12")


def test_files_leave_the_folder_after_their_events_are_stored(spark, folders):
    intake.take_in(spark, *folders)
    check(spark, *folders)
    intake.take_in(spark, *folders, files_per_trigger=1)
    check(spark, *folders)


@pytest.mark.parametrize("step", ["_store_batch", "_move"])
@pytest.mark.parametrize("after", [0, 1, 3])
def test_a_stop_at_any_point_loses_and_repeats_nothing(spark, folders, monkeypatch, step, after):
    real, calls = getattr(intake, step), []

    def stops(*args):
        if len(calls) == after:
            raise RuntimeError("stopped by the test")
        calls.append(args)
        return real(*args)

    monkeypatch.setattr(intake, step, stops)
    with pytest.raises(Exception, match="stopped by the test"):
        intake.take_in(spark, *folders, files_per_trigger=1 if step == "_store_batch" else 4)
    monkeypatch.undo()
    intake.take_in(spark, *folders, files_per_trigger=4)
    check(spark, *folders)


def test_files_are_looked_up_in_fewer_tasks_than_files(spark, tmp_path, monkeypatch):
    real, runs = intake._store_batch, set()

    def store(*args):
        runs.update(query.runId for query in spark.streams.active)
        real(*args)

    monkeypatch.setattr(intake, "_store_batch", store)
    (tmp_path / "landing").mkdir()
    for n in range(80):
        (tmp_path / f"landing/{n}.json").write_text("[]", encoding="utf-8")
    intake.take_in(spark, f"{tmp_path}/landing", f"{tmp_path}/store")
    assert intake.files_taken(spark, f"{tmp_path}/store").where("place = 'archive'").count() == 80
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for run in runs for job in tracker.getJobIdsForGroup(run) for stage in tracker.getJobInfo(job).stageIds]
    assert 0 < max(tracker.getStageInfo(stage).numTasks for stage in stages) < 80
