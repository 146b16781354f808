"""Files that nothing needs, judged from a small store made up for the test."""

import json
import os

from audiolake.operators.references import read_references, unreferenced_files
from audiolake.sources.listing import list_storage


def test_unreferenced_files(spark, scratch_dir):
    files = {
        "kept/audio/a.mp3": "", "kept/json/0.json": {"audio": "kept/audio/a.mp3"},
        "kept/audio/lost.mp3": "", "kept/audio/27/take.mp3": "", "kept/json/1.json": {"audio": None, "text": "no audio"},
        "kept/json/2.json": '{"audio": "kept/au', "kept/notes.txt": "",
        "x__rev_refs/pr/1/audio/json.mp3": "", "x__rev_refs/pr/1/json/5.json": {"audio": "x__rev_refs/pr/1/audio/json.mp3"},
        "Kept/audio/a.mp3": "", "gone/json/0.json": {"audio": "gone/audio/é +%20.mp3"}, "gone/audio/é +%20.mp3": "",
        "running/audio/b.mp3": "", "loose.json": {"audio": 3},
    }
    for path, content in files.items():
        target = os.path.join(scratch_dir, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as f:
            f.write(content if isinstance(content, str) else json.dumps(content))
    entries = spark.createDataFrame([("kept", 1), ("kept", 2), ("x__rev_refs/pr/1", 3), (None, 4)],
                                    "storage_name string, seq int")
    unfinished = spark.createDataFrame([("running",), (None,)], "storage_name string")
    found = unreferenced_files(list_storage(spark, scratch_dir), read_references(spark, scratch_dir), entries, unfinished)
    assert sorted(tuple(r) for r in found.collect()) == sorted([
        ("kept/audio/27/take.mp3", "kept", "audio", "record"), ("kept/audio/lost.mp3", "kept", "audio", "record"), ("Kept/audio/a.mp3", "Kept", "audio", "dataset"),
        ("gone/json/0.json", "gone", "metadata", "dataset"), ("gone/audio/é +%20.mp3", "gone", "audio", "dataset")])


def test_many_records_take_few_tasks(spark, scratch_dir):
    """The number of tasks doesn't grow with the number of small files; the records are made up for the test."""
    os.makedirs(os.path.join(scratch_dir, "_many/json"))
    for i in range(1500):
        with open(os.path.join(scratch_dir, f"_many/json/{i}.json"), "w", encoding="utf-8") as f:
            json.dump({"audio": f"_many/audio/{i}.mp3"}, f)
    found = read_references(spark, scratch_dir)
    assert found.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
    assert sorted(r.audio for r in found.collect()) == sorted(f"_many/audio/{i}.mp3" for i in range(1500))
