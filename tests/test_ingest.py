"""The ingest plan on hand-built clips covering every kind of audio value."""

import io
import os
import re
import wave

import pytest
from pyspark.sql import functions as F

from audiolake.operators.indexing import index_rows
from audiolake.plans import export, ingest

AUDIO = ("struct<bytes: binary, path: string, filename: string, "
         "samples: array<array<float>>, sampling_rate: int>")
SCHEMA = (f"storage_name string, source_file string, file_row int, audio {AUDIO}, "
          "audio_filename string, text string, speaker_id string, locale string, "
          "meta_blob binary")


def _wav(frames, channels=1, rate=16000):
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(channels)
        w.setsampwidth(2)
        w.setframerate(rate)
        w.writeframes(b"".join(int(v).to_bytes(2, "little", signed=True) for v in frames))
    return buf.getvalue()


def _audio(b=None, path=None, filename=None, samples=None, rate=None):
    return (b, path, filename, samples, rate)


# Clips made up for the test; one row of junk bytes stands for a corrupt file.
ROWS = [
    ("ds", "a", 0, _audio(samples=[[0.1, 0.2, 0.3]], rate=8000), "x.wav", "t0", "s1", "EN", None),
    ("ds", "a", 1, _audio(samples=[[0.5, 0.5, 0.5, 0.5], [0.1, 0.1, 0.1]], rate=16000), "x.wav",
     "t1", "s1", "en", b"\xff" * 1100),
    ("ds", "a", 2, _audio(b=_wav([1, 2, 3, 4], 2, 22050), filename="dir/clip.flac"), "", "t2",
     None, None, None),
    ("ds", "a", 3, _audio(b=b"not audio at all"), None, "t3", None, None, None),
    ("ds", "b", 0, _audio(path="/m/found.wav"), "ignored.wav", "t4", None, None, None),
    ("ds", "b", 1, _audio(path="/m/missing.wav"), None, "t5", None, None, None),
    ("ds", "b", 2, None, None, "t6", None, None, None),
    ("ds", "b", 3, _audio(), None, "t7", None, None, None),
    ("ds", "b", 4, _audio(path=""), None, "t8", None, None, None),
    ("ds", "b", 5, _audio(samples=[[]], rate=8000), None, "t9", None, None, None),
    ("ds", "a", 0, _audio(samples=[[0.1, 0.2, 0.3]], rate=8000), "x.wav", "t0", "s1", "EN", None),
    ("ds2", "z", 7, _audio(samples=[[0.0]], rate=48000), None, None, None, None, None),
    ("ds2", "y", 9, _audio(b=_wav([5, 6, 7])), None, None, None, None, None),
]


@pytest.fixture(scope="module")
def clips(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def source_audio(spark):
    return spark.createDataFrame([("/m/found.wav", 50, _wav([9, 9, 9, 9, 9]))],
                                 "path string, length bigint, content binary")


def test_statuses_names_and_counts(clips, source_audio):
    got = {(r.storage_name, r.row_idx): r for r in
           ingest.ingest_frame(clips, source_audio, codec="wav").collect()}
    assert len(got) == 12
    expect = {
        ("ds", 0): ("converted", "ds/audio/x.mp3", 8000, 3),
        ("ds", 1): ("converted", "ds/audio/1/x.mp3", 16000, 3),
        ("ds", 2): ("converted", "ds/audio/clip.mp3", 22050, 2),
        ("ds", 3): ("rejected", None, None, None),
        ("ds", 4): ("converted", "ds/audio/found.mp3", 16000, 5),
        ("ds", 5): ("missing", None, None, None),
        ("ds", 6): ("no_audio", None, None, None),
        ("ds", 7): ("no_audio", None, None, None),
        ("ds", 8): ("no_audio", None, None, None),
        ("ds", 9): ("no_audio", None, None, None),
        ("ds2", 0): ("converted", "ds2/audio/0.mp3", 16000, 3),
        ("ds2", 1): ("converted", "ds2/audio/1.mp3", 48000, 1),
    }
    for key, (status, path, rate, count) in expect.items():
        r = got[key]
        assert (r.status, r.audio_path, r.sample_rate, r.sample_count) == (status, path, rate,
                                                                            count), key
    assert got[("ds", 5)].source_path == "/m/missing.wav"
    assert got[("ds", 3)].error
    wav = bytes(got[("ds", 1)].audio_bytes)
    with wave.open(io.BytesIO(wav)) as w:
        assert (w.getnchannels(), w.getframerate(), w.getnframes()) == (1, 16000, 3)
    stereo = bytes(got[("ds", 2)].audio_bytes)
    with wave.open(io.BytesIO(stereo)) as w:
        frames = w.readframes(2)
    assert [int.from_bytes(frames[i:i + 2], "little", signed=True) for i in (0, 2)] == [1, 3]


def test_sinks_rerun_and_export(spark, clips, source_audio, scratch_dir):
    out = os.path.join(scratch_dir, "ingest")
    paths = ingest.write_ingest(spark, clips, source_audio, out, codec="wav")
    audio = ingest.read_audio(spark, paths)
    stats = {r.storage_name: r for r in spark.read.parquet(paths["stats"]).collect()}
    assert stats["ds"].total_files == 10 and stats["ds"].audio_files == 4
    assert stats["ds"].json_files == 9 and stats["ds"].rejected == 1
    assert stats["ds"].downloaded_files == 13
    assert spark.read.parquet(paths["rejects"]).count() == 1
    sized = (audio.filter(F.col("storage_name") == "ds")
             .select("status", "size_bytes", F.octet_length("audio_bytes").alias("n")).collect())
    assert all(r.size_bytes == r.n for r in sized)
    assert sum(r.size_bytes for r in sized if r.status == "converted") == stats["ds"].audio_bytes
    restat = ingest.ingest_stats(ingest.read_sink(spark, paths, "audio"))
    restat.collect()
    plan = restat._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: (\S+)", plan)
    assert schemas and all("audio_bytes" not in schema for schema in schemas)
    meta = spark.read.json(paths["metadata"])
    assert meta.count() == 11
    record = meta.filter((F.col("storage_name") == "ds") & (F.col("row_idx") == 1)).first()
    assert '"audio":"ds/audio/1/x.mp3"' in record.json
    assert "<1100 bytes of binary data (skipped)>" in record.json
    for name in ingest.SINK_SCHEMAS:
        inferred = (spark.read.json(paths[name]) if name == "metadata"
                    else spark.read.parquet(paths[name]))
        declared = ingest.read_sink(spark, paths, name)
        assert sorted(inferred.dtypes) == sorted(declared.dtypes), name
    first = sorted((r.storage_name, r.row_idx, r.status, bytes(r.audio_bytes or b""))
                   for r in audio.collect())
    rerun = ingest.write_ingest(spark, clips, source_audio, out, codec="wav")
    assert rerun["audio"] != paths["audio"]
    for sinks in (paths, rerun):  # a rerun gives the same rows and leaves earlier files alone
        again = sorted((r.storage_name, r.row_idx, r.status, bytes(r.audio_bytes or b""))
                       for r in ingest.read_audio(spark, sinks).collect())
        assert first == again

    root = os.path.join(scratch_dir, "files")
    listing = export.export_clip_files(audio, meta, root).collect()
    assert len(listing) == 6 + 11
    assert os.path.exists(os.path.join(root, "ds", "audio", "1", "x.wav"))
    assert os.path.exists(os.path.join(root, "ds", "json", "9.json"))


def test_resume_covers_the_rest(clips):
    labels = index_rows(clips)
    done = labels.filter(F.col("row_idx") < 4).select("storage_name", "row_idx")
    pending = ingest.pending_rows(labels, done)
    keys = {(r.storage_name, r.row_idx) for r in pending.collect()}
    assert keys | {(r.storage_name, r.row_idx) for r in done.collect()} == {
        (r.storage_name, r.row_idx) for r in labels.collect()}
    assert not keys & {(r.storage_name, r.row_idx) for r in done.collect()}


def _stored(spark, paths):
    """Everything an ingest gives its readers, with the audio itself."""
    audio = ingest.read_audio(spark, paths).drop("stored_file", "stored_row").collect()
    others = [r for name in ("metadata", "rejects", "stats") for r in ingest.read_sink(spark, paths, name).collect()]
    return sorted(map(str, audio)), sorted(map(str, others))


def test_stopped_run_is_continued(spark, clips, source_audio, scratch_dir):
    """A run that fails inside a dataset keeps its finished tasks; the next one converts only the rest."""
    clean = ingest.write_ingest(spark, clips, source_audio, os.path.join(scratch_dir, "clean"), codec="wav")
    rows = spark.createDataFrame(list({r[:3]: r for r in ROWS}.values()), SCHEMA).repartitionByRange(
        6, "storage_name", "source_file", "file_row")
    fails = rows.withColumn("audio_filename", F.when(
        F.col("source_file") == "z", F.raise_error(F.lit("stopped"))).otherwise(F.col("audio_filename")))
    out = os.path.join(scratch_dir, "stopped")
    with pytest.raises(Exception, match="stopped"):
        ingest.write_ingest(spark, fails, source_audio, out, codec="wav")
    run = ingest.unfinished_run(spark, out)
    before = spark.read.schema("source_file string, file_row int").parquet(f"{run}/clips/own").collect()
    assert before and len(before) < 12

    paths = ingest.write_ingest(spark, clips, source_audio, out, codec="wav", resume=True)
    assert paths["clips"].startswith(run) and ingest.unfinished_run(spark, out) is None
    assert _stored(spark, paths) == _stored(spark, clean)
    # Nothing was converted twice; one clip comes in two copies.
    converted = spark.read.schema("source_file string, file_row int").parquet(f"{run}/clips/own").collect()
    assert len(set(converted)) == 12 and len(converted) <= 13
    # Without an unfinished run, a new one begins.
    assert not ingest.write_ingest(spark, clips, source_audio, out, codec="wav", resume=True)["clips"].startswith(run)


def test_continued_run_follows_its_own_clips(spark, clips, source_audio, scratch_dir):
    """Clips that only the stopped run was given are left out, and files that were missing are looked for again."""
    out = os.path.join(scratch_dir, "other")
    run = f"{out}/run-1"
    ingest.note_run(spark, out, run, "started")
    own = ingest.convert_clips(clips, run, codec="wav")
    ingest.convert_pending(own, source_audio.limit(0), run, codec="wav")
    fewer = clips.filter("storage_name = 'ds'")
    paths = ingest.write_ingest(spark, fewer, source_audio, out, codec="wav", resume=True)
    clean = ingest.write_ingest(spark, fewer, source_audio, os.path.join(scratch_dir, "clean2"), codec="wav")
    assert paths["clips"].startswith(run)
    assert _stored(spark, paths) == _stored(spark, clean)


def test_finished_ranges(spark):
    done = spark.createDataFrame([("d", "a", i) for i in (0, 1, 1, 2, 5, 7, 8)] + [("d", "b", 3)],
                                 "storage_name string, source_file string, file_row int")
    ranges = ingest.finished_ranges(done)
    assert {(r.source_file, r.first_row, r.last_row) for r in ranges.collect()} == {
        ("a", 0, 2), ("a", 5, 5), ("a", 7, 8), ("b", 3, 3)}
    clips = spark.createDataFrame([("d", f, i) for f in "abc" for i in range(10)] + [("d", None, 1)], done.schema)
    left = ingest.without_ranges(clips, ranges).collect()
    assert {tuple(r) for r in left} == {tuple(r) for r in clips.collect()} - {tuple(r) for r in done.collect()}


def _from_file(spark, df, folder):
    path = os.path.join(folder, f"table-{len(df.columns)}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def test_audio_is_never_moved(spark, clips, source_audio, scratch_dir):
    """No plan that an ingest runs has an exchange with encoded audio, nor one with source files."""
    clips, source_audio = (_from_file(spark, df, scratch_dir) for df in (clips, source_audio))
    done = spark._jsparkSession.sharedState().statusStore()
    earlier = done.executionsCount()
    ingest.write_ingest(spark, clips, source_audio, os.path.join(scratch_dir, "still"), codec="wav")
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()  # plans are recorded in the background
    runs = done.executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())][earlier - done.executionsCount():]
    nodes = [node for plan in plans for node in plan.split("\n\n")]
    exchanges = [n for n in nodes if re.match(r"\s*\(\d+\) (Exchange|BroadcastExchange)", n)]
    assert len(exchanges) > 10 and any(re.search(r"\baudio_bytes#", n) for n in nodes)
    assert not [e for e in exchanges if re.search(r"\b(audio|audio_bytes|data|content|samples)#", e)]


def test_labels_read_stored_clips_once(spark, scratch_dir):
    """What the labels are made from is kept, so using them doesn't read the clips again; odd rows stay as they are."""
    rows = [("d", "a", 0, "embedded", None, "x.wav", None), ("d", "a", 0, "embedded", None, "x.wav", None),
            ("d", "a", 1, "embedded", None, "x.wav", None), ("d", "a", 2, "other", None, None, None),
            ("d", "b", 0, "samples", None, None, None), ("e", "a", 7, "path", None, None, "p/y.wav"),
            (None, "a", 1, "path", None, None, "p/z.wav")]
    staged = _from_file(spark, spark.createDataFrame(
        rows, "storage_name string, source_file string, file_row int, kind string, audio_filename string, "
              "name_filename string, name_path string"), scratch_dir)
    labels = ingest.labels_from_staged(staged)
    assert not labels.inputFiles()
    found = {(r.storage_name, r.source_file, r.file_row): (r.row_idx, r.file_path) for r in labels.collect()}
    assert labels.count() == len(found) == 5 and found == {
        ("d", "a", 0): (0, "audio/x.mp3"), ("d", "a", 1): (1, "audio/1/x.mp3"), ("d", "a", 2): (2, None),
        ("d", "b", 0): (3, "audio/3.mp3"), ("e", "a", 7): (0, "audio/y.mp3")}


def test_missing_audio_column_fails(clips, source_audio):
    with pytest.raises(ValueError, match="audio"):
        ingest.ingest_frame(clips.withColumnRenamed("audio", "speech_audio"), source_audio)


def test_progress_checkpoints_match_running_counts(clips, source_audio):
    result = ingest.ingest_frame(clips, source_audio, codec="wav")
    rows = result.select("storage_name", "row_idx", "status").collect()
    got = {(r.storage_name, r.row_idx): (r.rows_done, r.files_done)
           for r in ingest.progress_checkpoints(result, 2).collect()}
    want = {}
    for name in {r.storage_name for r in rows}:
        kept = sorted((r.row_idx, r.status) for r in rows
                      if r.storage_name == name and r.status != "rejected")
        done = conv = 0
        for idx, status in kept:
            done += 1
            conv += status == "converted"
            if idx % 2 == 0:
                want[(name, idx)] = (done, done + conv)
    assert got == want


def test_other_audio_shapes(spark, source_audio):
    wav = _wav([4, 4, 4])
    raw = spark.createDataFrame([("r", "f", 0, wav), ("r", "f", 1, None)],
                                "storage_name string, source_file string, file_row int, "
                                "audio binary")
    got = {r.row_idx: (r.status, r.sample_count) for r in
           ingest.ingest_frame(raw, source_audio, codec="wav").collect()}
    assert got == {0: ("converted", 3), 1: ("no_audio", None)}
    arr = spark.createDataFrame([("a", "f", 0, ([0.5, -0.5], 8000))],
                                "storage_name string, source_file string, file_row int, "
                                "audio struct<array: array<float>, sampling_rate: int>")
    row = ingest.ingest_frame(arr, source_audio, codec="wav").first()
    assert (row.status, row.sample_rate, row.sample_count) == ("converted", 8000, 2)
    partial = spark.createDataFrame([("p", "f", 0, (None, "/m/found.wav"))],
                                    "storage_name string, source_file string, file_row int, "
                                    "audio struct<bytes: binary, path: string>")
    row = ingest.ingest_frame(partial, source_audio, codec="wav").first()
    assert (row.status, row.audio_path) == ("converted", "p/audio/found.mp3")


def test_stream_batch_after_an_empty_one(spark, clips, source_audio, scratch_dir):
    from audiolake.streaming import ingest as streaming

    out = os.path.join(scratch_dir, "stream")
    streaming.process_batch(clips.limit(0), 0, source_audio, out, codec="wav")
    streaming.process_batch(clips, 1, source_audio, out, codec="wav")
    got = sorted((r.storage_name, r.row_idx, r.status, r.audio_path)
                 for r in streaming.ingest_stream_result(spark, out).collect())
    want = sorted((r.storage_name, r.row_idx, r.status, r.audio_path)
                  for r in ingest.ingest_frame(clips, source_audio, codec="wav").collect())
    assert got == want


def test_outcomes_equal_an_ingest(spark, data_root):
    """Status questions are answered without encoding; the answers are those of a full ingest."""
    root = os.path.join(os.path.dirname(data_root), "sf0.001")
    clips, files = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("clips", "source_audio"))
    columns = ["storage_name", "row_idx", "kind", "status", "audio_path", "source_path", "error", "sample_count"]
    full = ingest.ingest_frame(clips, files, codec="wav").select(*columns)
    outcomes = ingest.ingest_outcomes(clips, files)
    assert "audio_bytes" not in outcomes.columns
    found = sorted(map(str, outcomes.select(*columns).collect()))
    assert found and found == sorted(map(str, full.collect()))
