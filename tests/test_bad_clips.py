"""Bad, late and repeated clips, made up for the tests, beside good ones."""

import datetime as dt

import pytest

from audiolake.functions.codec import pack_wav
from audiolake.plans.export import export_clip_files
from audiolake.plans.ingest import RESULT_COLUMNS, ingest_frame
from audiolake.streaming.ingest import ingest_stream_result, process_batch

CLIPS = ("storage_name string, source_file string, file_row int, "
         "audio struct<bytes:binary,path:string,filename:string,samples:array<array<float>>,sampling_rate:int>, "
         "audio_filename string")
WAV = pack_wav([1, 2, 3, 4] * 25, 8000)


def clip(row, data=None, path=None, samples=None, rate=None, name="a"):
    return ("d", "f", row, (data, path, None, samples, rate), name)


@pytest.fixture()
def files(spark):
    return spark.createDataFrame([("/a.wav", WAV)], "path string, content binary")


def test_bad_clips_are_set_aside_and_the_others_go_on(spark, files):
    sound = [[0.0, 0.5, -0.5]]
    clips = spark.createDataFrame([
        clip(0, samples=sound, rate=8000), clip(1, samples=sound, rate=-1), clip(2, samples=sound),
        clip(3, data=WAV[:84]), clip(4, data=WAV), clip(5, data=b"junk"), clip(6, path="/a.wav")], CLIPS)
    found = {r.row_idx: r for r in ingest_frame(clips, files, "wav").collect()}
    assert [found[i].status for i in range(7)] == [
        "converted", "rejected", "rejected", "rejected", "converted", "rejected", "converted"]
    assert [found[i].sample_rate for i in range(7)] == [8000, None, None, None, 8000, None, 8000]
    assert found[3].error == "truncated: 20 of 100 frames"
    assert all(found[i].error for i in (1, 2, 3, 5))


def test_late_and_repeated_rows_of_a_stream_are_kept_once(spark, files, scratch_dir):
    rows = {i: clip(i, data=WAV if i % 2 else None, path=None if i % 2 else "/a.wav") for i in (0, 3, 5, 6)}
    out = f"{scratch_dir}/out"
    batches = [(0, (0, 5)), (1, (3, 6, 5)), (1, (3, 6, 5))]
    for number, keys in batches:
        process_batch(spark.createDataFrame([rows[k] for k in keys], CLIPS), number, files, out, "wav")
    got = sorted(map(tuple, ingest_stream_result(spark, out).select(*RESULT_COLUMNS).collect()))
    whole = ingest_frame(spark.createDataFrame(list(rows.values()), CLIPS), files, "wav")
    assert got == sorted(map(tuple, whole.select(*RESULT_COLUMNS).collect()))
    assert len(got) == 4


def test_export_refuses_storage_it_cannot_write(spark):
    table = spark.createDataFrame([], "storage_name string, codec string, status string, audio_path string, "
                                      "audio_bytes binary, row_idx long, json string")
    with pytest.raises(ValueError, match="mounted folders only"):
        export_clip_files(table, table, "hdfs://namenode/exports")
