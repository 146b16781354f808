"""Audio operators: float mixing, PCM quantizing, WAV packing, decoding and metadata."""

import io
import math
import struct
import tracemalloc
import wave

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from audiolake import jobs
from audiolake.functions import codec
from audiolake.operators import audio, metadata


def test_quantize_edge_values(spark):
    df = spark.createDataFrame([([0.0, 0.5, -0.5, 1.0, -1.0, 1.5, float("nan")],)],
                               "x array<float>")
    got = df.select(audio.quantize_expr(F.col("x"))).first()[0]
    assert got == [0, 16383, -16383, 32767, -32767, 32767, 0]
    assert codec.quantize_pcm16(np.array([0, 0.5, -0.5, 1, -1, 1.5, np.nan],
                                         dtype=np.float32)).tolist() == got


def test_downmix_shortest_channel_and_nan(spark):
    rows = [([[0.25, 0.5, 0.75], [0.75, float("nan")]],), ([[0.1, 0.2]],), ([],)]
    df = spark.createDataFrame(rows, "s array<array<float>>")
    got = [r[0] for r in df.select(audio.downmix_expr(F.col("s"))).collect()]
    assert got[0][0] == 0.5 and math.isnan(got[0][1]) and len(got[0]) == 2
    assert got[1] == [np.float32(0.1).item(), np.float32(0.2).item()]
    assert got[2] == []


def test_native_and_vectorized_paths_agree(spark, data_root):
    """The ingest mixes and quantizes with NumPy; the column operators natively."""
    clips = audio.indexed_clips(spark.read.parquet(f"{data_root}/clips.parquet"))
    rows = (clips.filter("kind = 'samples'")
            .select(F.col("audio.samples").alias("s"),
                    audio.quantize_expr(audio.downmix_expr(F.col("audio.samples"))).alias("pcm"))
            .collect())
    assert rows
    for r in rows:
        mono = codec.downmix_float([np.asarray(c, dtype=np.float32) for c in r.s])
        assert codec.quantize_pcm16(mono).tolist() == r.pcm


def test_pack_wav_is_canonical(spark, data_root):
    wavs = jobs.pack_wav(spark, data_root).collect()
    pcm = {(r.storage_name, r.row_idx): r.pcm for r in jobs.quantize_pcm16(spark, data_root).collect()}
    assert wavs
    for r in wavs:
        data = bytes(r.wav)
        assert r.size_bytes == len(data) == 44 + 2 * len(pcm[(r.storage_name, r.row_idx)])
        with wave.open(io.BytesIO(data)) as w:
            assert (w.getnchannels(), w.getsampwidth()) == (1, 2)
            frames = w.readframes(w.getnframes())
        values = struct.unpack(f"<{len(frames) // 2}h", frames)
        assert list(values) == pcm[(r.storage_name, r.row_idx)]
        assert data[:4] == b"RIFF" and data[8:16] == b"WAVEfmt "
        rate, byte_rate = struct.unpack("<II", data[24:32])
        assert byte_rate == 2 * rate


def test_decode_wav_and_junk():
    pcm = np.array([[1, -1], [300, 100], [-5, -7]], dtype=np.int16)
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(2)
        w.setsampwidth(2)
        w.setframerate(22050)
        w.writeframes(pcm.tobytes())
    rate, channels, decoded = codec.decode_wav(buf.getvalue())
    assert (rate, channels) == (22050, 2)
    assert decoded.tolist() == pcm.tolist()
    assert codec.downmix_pcm16(decoded).tolist() == [0, 200, -6]
    # Made-up corrupt payloads for the failure path.
    for junk in (b"", b"RIFF\x00\x00", bytes(range(200))):
        try:
            codec.decode_wav(junk)
        except codec.DecodeError:
            continue
        raise AssertionError("junk decoded")


def test_binary_text_limits(spark):
    long_blob = b"a" * 1025
    exact = "é".encode() * 512
    rows = [(None,), (long_blob,), (exact,), (b"ok\xff\xfe",)]
    df = spark.createDataFrame(rows, "b binary")
    got = [r[0] for r in df.select(metadata.binary_text(F.col("b"))).collect()]
    assert got[0] is None
    assert got[1] == "<1025 bytes of binary data (skipped)>"
    assert got[2] == "é" * 512
    assert got[3] == b"ok\xff\xfe".decode("utf-8", "replace")


def test_sanitize_matches_python_decoding(spark, data_root):
    clips = spark.read.parquet(f"{data_root}/clips.parquet")
    got = jobs.sanitize_metadata(spark, data_root).collect()
    blobs = {}
    idx = {(r.storage_name, r.source_file, r.file_row): r.row_idx
           for r in jobs.index_rows(spark, data_root).collect()}
    for r in clips.select("storage_name", "source_file", "file_row", "meta_blob").collect():
        blobs[(r.storage_name, idx[(r.storage_name, r.source_file, r.file_row)])] = r.meta_blob
    for r in got:
        b = blobs[(r.storage_name, r.row_idx)]
        if b is None:
            assert r.meta_text is None
        elif len(b) > 1024:
            assert r.meta_text == f"<{len(b)} bytes of binary data (skipped)>"
        else:
            assert r.meta_text == bytes(b).decode("utf-8", "replace")


def test_packing_holds_samples_compactly():
    """Packing a batch takes a small multiple of its size, not a Python number per sample."""
    pcm = pa.array([np.arange(20_000, dtype=np.int16), None] * 40, pa.list_(pa.int16()))
    batch = pa.RecordBatch.from_arrays([pa.array(["a"] * 80), pa.array(range(80)), pcm, pa.array([8000] * 80, pa.int32())],
                                       names=["storage_name", "row_idx", "pcm", "sample_rate"])
    tracemalloc.start()
    wavs = [w for out in audio._pack_batches([batch]) for w in out.column("wav").to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * batch.nbytes
    assert wavs == [codec.pack_wav(np.arange(20_000), 8000), None] * 40
