"""NumPy signal processing for feature jobs: resampling, log-mel, normalisation, masks."""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import xxhash

LOG_GUARD = 2.0**-24
#: Frames whose spectra are held at once, so that a long clip needs little more memory than its features.
FRAMES_AT_ONCE = 1024


def resampled_length(n: int, source_rate: int, target_rate: int) -> int:
    """``ceil(n * target / source)`` in integers."""
    return -(-n * target_rate // source_rate)


def resample(x: np.ndarray, source_rate: int, target_rate: int) -> np.ndarray:
    """Band-limited resampling of a mono signal by spectrum truncation or zero padding.

    Downsampling drops content above the new Nyquist; silence stays silent and a sine
    below both Nyquist limits keeps its frequency.
    """
    x = np.asarray(x, dtype=np.float64)
    if source_rate == target_rate or x.size == 0:
        return x.astype(np.float32)
    n_out = resampled_length(x.size, source_rate, target_rate)
    spec = np.fft.rfft(x)
    out_bins = n_out // 2 + 1
    keep = min(spec.size, out_bins)
    padded = np.zeros(out_bins, dtype=np.complex128)
    padded[:keep] = spec[:keep]
    y = np.fft.irfft(padded, n_out) * (n_out / x.size)
    return np.clip(y, -1.0, 1.0).astype(np.float32)


def hz_to_mel(f):
    return 2595.0 * np.log10(1.0 + np.asarray(f, dtype=np.float64) / 700.0)


def mel_to_hz(m):
    return 700.0 * (10.0 ** (np.asarray(m, dtype=np.float64) / 2595.0) - 1.0)


@lru_cache(maxsize=16)
def mel_filterbank(n_mels: int, n_fft: int, sample_rate: int, fmin: float = 0.0, fmax: float | None = None) -> np.ndarray:
    """(n_fft // 2 + 1, n_mels) triangular filters, equally spaced on the HTK mel scale."""
    fmax = fmax or sample_rate / 2.0
    bins = np.fft.rfftfreq(n_fft, 1.0 / sample_rate)
    edges = mel_to_hz(np.linspace(hz_to_mel(fmin), hz_to_mel(fmax), n_mels + 2))
    lower, centre, upper = edges[:-2, None], edges[1:-1, None], edges[2:, None]
    rising = (bins[None, :] - lower) / np.maximum(centre - lower, 1e-10)
    falling = (upper - bins[None, :]) / np.maximum(upper - centre, 1e-10)
    fb = np.maximum(0.0, np.minimum(rising, falling))
    # a filter narrower than the bin spacing would be empty; give it its nearest bin
    for k in np.flatnonzero(fb.sum(axis=1) == 0):
        fb[k, int(np.argmin(np.abs(bins - centre[k, 0])))] = 1.0
    return fb.T.astype(np.float64)


@lru_cache(maxsize=16)
def _window(win_length: int, n_fft: int) -> np.ndarray:
    w = np.hanning(win_length + 1)[:-1] if win_length > 1 else np.ones(1)
    left = (n_fft - win_length) // 2
    out = np.zeros(n_fft)
    out[left : left + win_length] = w
    return out


def add_dither(x: np.ndarray, deviation: float, key: str, seed: int = 42, epoch: int = 0) -> np.ndarray:
    """The samples with normal noise that depends only on seed, epoch and key."""
    noise = np.random.default_rng(xxhash.xxh64_intdigest(f"{seed}:{epoch}:{key}:dither"))
    return x + deviation * noise.standard_normal(x.size)


def log_mel(x: np.ndarray, sample_rate: int = 16000, n_mels: int = 128, win_length: int = 400, hop: int = 160, n_fft: int = 512) -> np.ndarray:
    """Centred-frame log-mel spectrogram, (1 + len(x) // hop, n_mels) float32."""
    x = np.asarray(x, dtype=np.float64)
    pad = n_fft // 2
    padded = np.concatenate([np.zeros(pad), x, np.zeros(pad)])
    n_frames = 1 + x.size // hop
    out = np.empty((n_frames, n_mels), dtype=np.float32)
    for first in range(0, n_frames, FRAMES_AT_ONCE):
        part = np.arange(first, min(first + FRAMES_AT_ONCE, n_frames))
        frames = padded[np.arange(n_fft)[None, :] + hop * part[:, None]] * _window(win_length, n_fft)[None, :]
        power = np.abs(np.fft.rfft(frames, n=n_fft, axis=1)) ** 2
        out[part] = np.log(power @ mel_filterbank(n_mels, n_fft, sample_rate) + LOG_GUARD)
    return out


def normalize_per_feature(feats: np.ndarray, eps: float = 1e-5) -> np.ndarray:
    """Per bin over time: (x - mean) / (sample std + eps); one frame gives zeros."""
    f = np.asarray(feats, dtype=np.float64)
    if f.shape[0] <= 1:
        return np.zeros_like(f, dtype=np.float32)
    mean = f.mean(axis=0, keepdims=True)
    std = f.std(axis=0, ddof=1, keepdims=True)
    return ((f - mean) / (std + eps)).astype(np.float32)


def _draw(seed: int, epoch: int, key: str, what: str, i: int, modulus: int) -> int:
    if modulus <= 0:
        return 0
    return xxhash.xxh64_intdigest(f"{seed}:{epoch}:{key}:{what}:{i}") % modulus


def augment_masks(key: str, n_frames: int, n_mels: int, freq_masks: int = 2, freq_width: int = 27,
                  time_masks: int = 10, time_width: float = 0.05, seed: int = 42, epoch: int = 0):
    """Seeded (start, width) pairs for frequency and time masks, all inside the matrix."""
    fm = []
    for i in range(freq_masks):
        w = _draw(seed, epoch, key, "fw", i, min(freq_width, n_mels) + 1)
        fm.append((_draw(seed, epoch, key, "fs", i, n_mels - w + 1), w))
    max_t = int(math.floor(time_width * n_frames))
    tm = []
    for i in range(time_masks):
        w = _draw(seed, epoch, key, "tw", i, max_t + 1)
        tm.append((_draw(seed, epoch, key, "ts", i, n_frames - w + 1), w))
    return fm, tm


def apply_masks(feats: np.ndarray, fm, tm) -> np.ndarray:
    out = np.array(feats, dtype=np.float32, copy=True)
    for s, w in fm:
        out[:, s : s + w] = 0.0
    for s, w in tm:
        out[s : s + w, :] = 0.0
    return out
