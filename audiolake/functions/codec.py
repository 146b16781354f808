"""Per-clip audio helpers run inside Arrow batches on the executors.

They decode 16-bit (and other integer) PCM WAV files with the standard
``wave`` module, mix channels to mono, quantize float samples to 16-bit PCM
and wrap PCM as WAV. MP3 output pipes PCM through an installed ``ffmpeg``;
there is no codec of our own.
"""

from __future__ import annotations

import io
import shutil
import struct
import subprocess
import wave

import numpy as np

MP3_BITRATE = "192k"


class DecodeError(ValueError):
    """The bytes are not an audio file the decoder reads."""


def ffmpeg_path() -> str | None:
    return shutil.which("ffmpeg")


def resolve_codec(codec: str) -> str:
    """``mp3``, ``wav`` or ``none``; ``auto`` is mp3 when ffmpeg is installed, else wav."""
    if codec == "none":
        return codec
    if codec == "auto":
        return "mp3" if ffmpeg_path() else "wav"
    if codec not in ("mp3", "wav"):
        raise ValueError(f"unknown codec {codec!r}")
    if codec == "mp3" and not ffmpeg_path():
        raise RuntimeError("MP3 output needs ffmpeg on every executor's PATH")
    return codec


def _to_int16(raw: bytes, width: int) -> np.ndarray:
    if width == 2:
        return np.frombuffer(raw, dtype="<i2")
    if width == 1:
        return ((np.frombuffer(raw, dtype=np.uint8).astype(np.int16) - 128) << 8).astype(np.int16)
    if width == 3:
        b = np.frombuffer(raw, dtype=np.uint8).reshape(-1, 3)
        return (b[:, 1].astype(np.uint16) | (b[:, 2].astype(np.uint16) << 8)).view(np.int16)
    if width == 4:
        return (np.frombuffer(raw, dtype="<i4") >> 16).astype(np.int16)
    raise DecodeError(f"unsupported sample width {width}")


def decode_wav(data: bytes, streamed: bool = False) -> tuple[int, int, np.ndarray]:
    """Return ``(sample_rate, channels, pcm)`` with ``pcm`` int16 of shape (frames, channels).

    A file with fewer frames than its header declares is truncated and not
    decoded. ``streamed`` files were written without knowing their length.
    """
    try:
        with wave.open(io.BytesIO(data)) as w:
            rate, channels, width = w.getframerate(), w.getnchannels(), w.getsampwidth()
            declared = w.getnframes()
            raw = w.readframes(declared)
    except (wave.Error, EOFError, struct.error, ValueError) as exc:
        raise DecodeError(f"not a readable WAV file: {exc}") from exc
    if channels < 1 or rate < 1:
        raise DecodeError("WAV header has no channels or no rate")
    frame_bytes = width * channels
    if not streamed and len(raw) < declared * frame_bytes:
        raise DecodeError(f"truncated: {len(raw) // frame_bytes} of {declared} frames")
    usable = len(raw) - len(raw) % frame_bytes
    pcm = _to_int16(raw[:usable], width).reshape(-1, channels)
    return rate, channels, pcm


def decode_with_ffmpeg(data: bytes) -> tuple[int, int, np.ndarray]:
    """Decode any container ffmpeg reads to 16-bit PCM, keeping rate and channels."""
    exe = ffmpeg_path()
    if not exe:
        raise DecodeError("no decoder for this format")
    probe = subprocess.run([exe, "-hide_banner", "-i", "pipe:0", "-f", "wav", "pipe:1"],
                           input=data, capture_output=True, check=False)
    if probe.returncode != 0:
        raise DecodeError("ffmpeg could not decode the file")
    return decode_wav(probe.stdout, streamed=True)


def decode_audio_file(data: bytes) -> tuple[int, int, np.ndarray]:
    """Decode a PCM WAV file natively, anything else through ffmpeg when installed."""
    pcm_wav = data[:4] == b"RIFF" and data[20:22] in (b"\x01\x00", b"\xfe\xff")
    if pcm_wav or not ffmpeg_path():
        return decode_wav(data)
    return decode_with_ffmpeg(data)


def downmix_pcm16(pcm: np.ndarray) -> np.ndarray:
    """Mono int16 from (frames, channels) int16: the floored integer mean."""
    if pcm.shape[1] == 1:
        return pcm[:, 0].copy()
    return np.floor_divide(pcm.astype(np.int64).sum(axis=1), pcm.shape[1]).astype(np.int16)


def downmix_float(channels: list) -> np.ndarray:
    """Mono float32: per-sample mean of the channels in double, over the shortest channel."""
    if not channels:
        return np.zeros(0, dtype=np.float32)
    n = min(len(c) for c in channels)
    if len(channels) == 1:
        return np.asarray(channels[0][:n], dtype=np.float32)
    total = np.zeros(n, dtype=np.float64)
    for c in channels:
        total += np.asarray(c[:n], dtype=np.float64)
    return (total / len(channels)).astype(np.float32)


def quantize_pcm16(mono: np.ndarray) -> np.ndarray:
    """NaN to 0, clamp to [-1, 1], scale by 32767 in float32, truncate to int16."""
    x = np.asarray(mono, dtype=np.float32)
    x = np.where(np.isnan(x), np.float32(0.0), x)
    x = np.clip(x, np.float32(-1.0), np.float32(1.0))
    return (x * np.float32(32767.0)).astype(np.int16)


def wav_header(rate: int, n_samples: int) -> bytes:
    """Canonical 44-byte header of a mono 16-bit PCM WAV file."""
    data_len = 2 * n_samples
    return (b"RIFF" + struct.pack("<I", 36 + data_len) + b"WAVE"
            + b"fmt " + struct.pack("<IHHIIHH", 16, 1, 1, rate, 2 * rate, 2, 16)
            + b"data" + struct.pack("<I", data_len))


def pack_wav(pcm: np.ndarray, rate: int) -> bytes:
    """Mono 16-bit little-endian WAV bytes."""
    pcm = np.asarray(pcm, dtype=np.int16)
    return wav_header(int(rate), len(pcm)) + pcm.astype("<i2").tobytes()


def encode_mp3(pcm: np.ndarray, rate: int) -> bytes:
    """Mono MP3 at 192 kbit/s and the source rate, through ffmpeg."""
    exe = ffmpeg_path()
    if not exe:
        raise RuntimeError("MP3 output needs ffmpeg on every executor's PATH")
    run = subprocess.run(
        [exe, "-hide_banner", "-loglevel", "error", "-f", "s16le", "-ar", str(int(rate)),
         "-ac", "1", "-i", "pipe:0", "-ac", "1", "-ar", str(int(rate)), "-b:a", MP3_BITRATE,
         "-f", "mp3", "pipe:1"],
        input=np.asarray(pcm, dtype="<i2").tobytes(), capture_output=True, check=False)
    if run.returncode != 0:
        raise RuntimeError(run.stderr.decode("utf-8", "replace"))
    return run.stdout


def encode(pcm: np.ndarray, rate: int, codec: str) -> bytes | None:
    """The encoded clip; None for the codec ``none``, where only the outcome is wanted."""
    if codec == "none":
        return None
    return encode_mp3(pcm, rate) if codec == "mp3" else pack_wav(pcm, rate)
